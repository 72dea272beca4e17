-- uses: all_copies
-- The rides of both loads, each with its latest ingestion in either.
SELECT ride_id, pickup_datetime, pickup_time, epoch(pickup_time)::BIGINT AS pickup_second,
    pickup_time::DATE AS pickup_date, strftime(pickup_time, '%Y-%m') AS pickup_month,
    hour(pickup_time)::INT AS pickup_hour, dayofweek(pickup_time)::INT AS pickup_day_of_week,
    borough_approximation, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, ends_inside,
    c.passenger_count AS raw_passengers, nullif(greatest(c.passenger_count, 0), 0) AS passenger_count,
    c.fare_amount AS raw_fare, nullif(greatest(c.fare_amount, 0), 0) AS fare_amount,
    km AS trip_distance_km,
    min(ingestion_timestamp) FILTER (NOT is_delta) AS first_staged,
    max(ingestion_timestamp) FILTER (NOT is_delta) AS last_staged,
    max(ingestion_timestamp) FILTER (is_delta) AS last_in_delta
FROM all_copies c
WHERE has_coordinates AND starts_inside AND pickup_time IS NOT NULL
GROUP BY ALL
