-- uses: all_days
SELECT * EXCLUDE (with_delta) FROM all_days WHERE NOT with_delta
