-- uses: all_rides
WITH points AS (
    SELECT ride_id, last_staged IS NOT NULL AS is_staged,
        unnest(['pickup', 'dropoff']) AS endpoint,
        unnest([pickup_longitude, dropoff_longitude]) AS longitude,
        unnest([pickup_latitude, dropoff_latitude]) AS latitude
    FROM all_rides
)
SELECT *,
    md5(regexp_replace(longitude::VARCHAR, '\.0$', '') || '-' || regexp_replace(latitude::VARCHAR, '\.0$', ''))
        AS location_id,
    CASE
        WHEN latitude < 40.7 THEN 'Brooklyn'
        WHEN latitude > 40.9 THEN 'Bronx'
        WHEN longitude NOT BETWEEN -74.0 AND -73.95 THEN 'Queens'
        WHEN latitude <= 40.8 THEN 'Manhattan South'
        WHEN latitude <= 40.85 THEN 'Manhattan Midtown'
        ELSE 'Manhattan North'
    END AS zone
FROM points
