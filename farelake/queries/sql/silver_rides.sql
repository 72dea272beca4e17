-- uses: rides
SELECT ride_id, pickup_datetime, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
    raw_passengers AS passenger_count, raw_fare AS fare_amount, last_staged AS ingestion_timestamp,
    rides.passenger_count AS passenger_count_clean, rides.fare_amount AS fare_amount_clean, trip_distance_km,
    15 AS trip_duration_minutes, pickup_date, pickup_hour, pickup_day_of_week, borough_approximation,
    'valid' AS location_validation
FROM rides
