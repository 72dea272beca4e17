-- uses: staged_events
SELECT * FROM staged_events WHERE reason IS NOT NULL
