-- uses: base_rides
WITH flagged AS (
    SELECT *,
        pickup_latitude BETWEEN -74.3 AND -73.7 AND pickup_longitude BETWEEN 40.5 AND 40.9 AS at_start,
        dropoff_latitude BETWEEN -74.3 AND -73.7 AND dropoff_longitude BETWEEN 40.5 AND 40.9 AS at_end
    FROM base_rides
    WHERE COLUMNS('itude$') IS NOT NULL
)
SELECT pickup_datetime,
    if(at_start, f.pickup_latitude, f.pickup_longitude) AS pickup_longitude,
    if(at_start, f.pickup_longitude, f.pickup_latitude) AS pickup_latitude,
    if(at_end, f.dropoff_latitude, f.dropoff_longitude) AS dropoff_longitude,
    if(at_end, f.dropoff_longitude, f.dropoff_latitude) AS dropoff_latitude,
    passenger_count, fare_amount, if(at_start AND at_end, 'both', if(at_start, 'pickup', 'dropoff')) AS repaired
FROM flagged f
WHERE at_start OR at_end
