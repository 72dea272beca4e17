-- uses: staged_copies, rides, all_endpoints
WITH withdrawn AS (
    SELECT source_file FROM staged_copies
    WHERE make_timestamp(epoch_us(ingestion_timestamp))::DATE BETWEEN '2015-02-01' AND '2015-02-14'
), remaining AS (
    SELECT ride_id, max(ingestion_timestamp) AS last_left
    FROM staged_copies ANTI JOIN withdrawn USING (source_file)
    GROUP BY ride_id
), fates AS (
    SELECT * FROM rides LEFT JOIN remaining USING (ride_id)
)
SELECT 'fact_rides' AS model_name, ride_id AS row_key, if(last_left IS NULL, 'deleted', 'updated') AS rollback_action,
    last_left AS ingestion_timestamp, NULL::BIGINT AS total_rides, NULL::DOUBLE AS total_fare_revenue
FROM fates
WHERE last_left IS DISTINCT FROM last_staged
UNION ALL
SELECT 'location_dimension', location_id, 'deleted', NULL, NULL, NULL
FROM all_endpoints JOIN fates USING (ride_id)
GROUP BY location_id
HAVING count(last_left) = 0
UNION ALL
SELECT 'daily_metrics', pickup_date::VARCHAR, if(count(last_left) = 0, 'deleted', 'updated'), NULL,
    nullif(count(last_left), 0),
    round(sum(fare_amount::VARCHAR::DECIMAL(38, 18)) FILTER (last_left IS NOT NULL), 2)::DOUBLE
FROM fates
GROUP BY pickup_date
HAVING count(last_left) < count(*)
