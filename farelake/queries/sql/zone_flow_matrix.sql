-- uses: zoned_rides
WITH flows AS (
    SELECT pickup_zone, dropoff_zone, count(*) AS n, sum(fare_amount) AS revenue, avg(trip_distance_km) AS km
    FROM zoned_rides
    WHERE ends_inside
    GROUP BY ALL
)
SELECT f.pickup_zone, f.dropoff_zone, f.n AS rides, f.n - coalesce(back.n, 0) AS net_rides, f.revenue AS fare_revenue,
    f.km AS avg_distance_km, f.n / sum(f.n) OVER (PARTITION BY f.pickup_zone) AS origin_share
FROM flows f
LEFT JOIN flows back ON back.pickup_zone = f.dropoff_zone AND back.dropoff_zone = f.pickup_zone
