-- uses: all_rides
SELECT * FROM all_rides WHERE last_staged IS NOT NULL
