-- uses: staged_events
SELECT * EXCLUDE (reason) FROM staged_events
