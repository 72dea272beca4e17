-- uses: all_copies
SELECT * EXCLUDE (is_delta) FROM all_copies WHERE NOT is_delta
