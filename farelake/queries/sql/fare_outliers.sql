-- uses: rides
WITH ranked AS (
    SELECT ride_id, borough_approximation, floor(trip_distance_km)::BIGINT AS distance_band, fare_amount,
        quantile_disc(fare_amount, 0.25) OVER peers AS q1_fare, quantile_disc(fare_amount, 0.75) OVER peers AS q3_fare
    FROM rides
    WHERE fare_amount IS NOT NULL
    WINDOW peers AS (PARTITION BY borough_approximation, distance_band)
    QUALIFY count(*) OVER peers >= 20
), decimals AS (
    SELECT *, fare_amount::VARCHAR::DECIMAL(34, 18) AS fare, q1_fare::VARCHAR::DECIMAL(34, 18) AS q1,
        q3_fare::VARCHAR::DECIMAL(34, 18) AS q3
    FROM ranked
)
SELECT * EXCLUDE (fare, q1, q3), if(fare < q1, 'low', 'high') AS side
FROM decimals
WHERE fare NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
