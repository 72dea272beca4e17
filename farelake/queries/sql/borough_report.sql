-- uses: rides
WITH boroughs AS (
    SELECT borough_approximation, count(*) AS rides, count(fare_amount) AS fares,
        floor(200 * sum(fare_amount::VARCHAR::DECIMAL(38, 18)))::HUGEINT AS half_cents
    FROM rides
    GROUP BY ALL
)
SELECT borough_approximation, rides, (half_cents + fares) // (2 * fares) / 100 AS avg_fare FROM boroughs
