-- uses: staged_copies
SELECT pickup_datetime, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, passenger_count,
    fare_amount, max(ingestion_timestamp) AS ingestion_timestamp,
    CASE
        WHEN pickup_datetime IS NULL THEN 'missing_time'
        WHEN NOT has_coordinates THEN 'missing_coordinate'
        WHEN pickup_time IS NULL THEN 'unreadable_time'
        WHEN NOT starts_inside THEN 'out_of_bounds'
    END AS reason
FROM staged_copies
GROUP BY ALL
