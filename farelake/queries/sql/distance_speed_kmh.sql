-- uses: rides
SELECT ride_id, trip_distance_km, 15 AS trip_duration_minutes, 4 * trip_distance_km AS distance_speed_kmh FROM rides
