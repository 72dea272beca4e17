-- uses: all_copies, all_rides, rides, location_dimension
WITH distinct_events AS (
    SELECT bool_and(is_delta) AS is_new FROM all_copies GROUP BY ride_id, pickup_datetime
)
SELECT 'base_rides' AS model_name, false AS rebuilt, count(*) FILTER (NOT is_new) AS rows_before, count(*) AS rows_after
FROM distinct_events
UNION ALL SELECT 'silver_rides', false, count(last_staged), count(*) FROM all_rides
UNION ALL SELECT 'fact_rides', true, count(last_staged), count(*) FILTER (
    pickup_month = '2015-01' AND pickup_longitude BETWEEN -74.05 AND -73.75 AND pickup_latitude BETWEEN 40.58 AND 40.90
) FROM all_rides
UNION ALL SELECT 'location_dimension', false, count(*), count(*) FROM location_dimension
UNION ALL SELECT 'daily_metrics', false, count(DISTINCT pickup_date), count(DISTINCT pickup_date) FROM rides
