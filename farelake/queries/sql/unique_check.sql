-- uses: staged_copies
SELECT ride_id, count(*) AS occurrences FROM staged_copies GROUP BY ride_id HAVING occurrences > 1
