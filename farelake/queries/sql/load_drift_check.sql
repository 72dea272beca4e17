-- uses: all_rides
WITH sided AS (
    SELECT * REPLACE (unnest([borough_approximation, 'ALL']) AS borough_approximation), last_staged IS NULL AS is_new
    FROM all_rides
), measured AS (
    SELECT borough_approximation, is_new,
        unnest(['fare_amount', 'trip_distance_km', 'passenger_count', 'pickup_hour', 'pickup_longitude',
            'pickup_latitude']) AS measure,
        unnest([fare_amount, trip_distance_km, passenger_count, pickup_hour, pickup_longitude, pickup_latitude]) AS x
    FROM sided
), shares AS (
    SELECT borough_approximation, measure,
        count(x) FILTER (NOT is_new) OVER sample AS old_values,
        count(x) FILTER (is_new) OVER sample AS new_values,
        count(x) FILTER (NOT is_new) OVER (sample ORDER BY x) / nullif(old_values, 0) AS old_share,
        count(x) FILTER (is_new) OVER (sample ORDER BY x) / nullif(new_values, 0) AS new_share
    FROM measured
    WINDOW sample AS (PARTITION BY borough_approximation, measure)
)
SELECT borough_approximation, measure, old_values, new_values, max(abs(old_share - new_share)) AS max_gap,
    max_gap > 1.63 * sqrt(1 / nullif(old_values, 0) + 1 / nullif(new_values, 0)) AS drifted
FROM shares
GROUP BY borough_approximation, measure, old_values, new_values
