-- uses: rides
WITH ids AS (SELECT ride_id, count(*) AS copies FROM rides GROUP BY ride_id), checks AS (
    SELECT unnest(['unique', 'not_null']) AS check_name, 'ride_id' AS column_name,
        coalesce(sum(copies), 0)::BIGINT AS rows_checked,
        unnest([count(ride_id) FILTER (copies > 1), coalesce(sum(copies) FILTER (ride_id IS NULL), 0)::BIGINT])
            AS failures
    FROM ids
)
SELECT unnest(['silver_rides', 'fact_rides']) AS model_name, *, failures = 0 AS passed FROM checks
