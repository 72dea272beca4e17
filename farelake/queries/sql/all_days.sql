-- uses: all_rides
-- Daily metrics without and with the next load. Amounts are whole numbers of 1e-18, so halves round exactly.
WITH amounts AS (
    SELECT *, unnest(if(last_staged IS NULL, [true], [false, true])) AS with_delta,
        replace(fare_amount::VARCHAR::DECIMAL(38, 18)::VARCHAR, '.', '')::HUGEINT AS fare,
        replace(trip_distance_km::VARCHAR::DECIMAL(38, 18)::VARCHAR, '.', '')::HUGEINT AS km,
        1000000000000000000::HUGEINT AS one
    FROM all_rides
), days AS (
    SELECT with_delta, pickup_date, pickup_day_of_week,
        count(DISTINCT ride_id) AS total_rides, count(DISTINCT passenger_count) AS total_passengers,
        list_transform([
            [sum(fare), min(one)], [sum(fare), count(fare) * min(one)], [min(fare), min(one)], [max(fare), min(one)],
            [sum(km), sum(one)], [sum(km), min(one)], [sum(passenger_count), count(passenger_count)],
            [sum(fare), sum(km)]
        ], lambda q: (200 * q[1] + q[2]) // nullif(2 * q[2], 0) / 100) AS m
    FROM amounts
    GROUP BY with_delta, pickup_date, pickup_day_of_week
)
SELECT * EXCLUDE (m), m[1] AS total_fare_revenue, m[2] AS avg_fare_amount, m[3] AS min_fare_amount,
    m[4] AS max_fare_amount, m[5] AS avg_trip_distance_km, m[6] AS total_trip_distance_km,
    m[7] AS avg_passengers_per_ride, m[8] AS avg_fare_per_km
FROM days
