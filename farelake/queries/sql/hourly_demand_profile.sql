-- uses: rides
WITH hours AS (
    SELECT borough_approximation, count(*) AS total, unnest(range(168)) AS n FROM rides GROUP BY borough_approximation
), slots AS (
    SELECT *, (n // 24)::INT AS pickup_day_of_week, (n % 24)::INT AS pickup_hour FROM hours
)
SELECT borough_approximation, pickup_day_of_week, pickup_hour, count(ride_id) AS rides,
    coalesce(sum(passenger_count), 0)::BIGINT AS passengers, avg(fare_amount) AS avg_fare,
    count(ride_id) / min(total) AS borough_share
FROM slots LEFT JOIN rides USING (borough_approximation, pickup_day_of_week, pickup_hour)
GROUP BY ALL
