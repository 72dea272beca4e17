-- uses: rides
SELECT ride_id, pickup_datetime, pickup_date, pickup_hour, pickup_day_of_week, borough_approximation,
    COLUMNS('itude$'), passenger_count, fare_amount, trip_distance_km, 15 AS trip_duration_minutes,
    (passenger_count // 15)::DOUBLE * 60 AS implied_speed_kmh,
    round(printf('%.14e', fare_amount / nullif(trip_distance_km, 0))::DECIMAL(38, 18), 2)::DOUBLE AS fare_per_km,
    last_staged AS ingestion_timestamp
FROM rides
