-- uses: rides
WITH routes AS (
    SELECT pickup_month, floor(pickup_longitude * 100)::INT AS from_x, floor(pickup_latitude * 100)::INT AS from_y,
        floor(dropoff_longitude * 100)::INT AS to_x, floor(dropoff_latitude * 100)::INT AS to_y,
        count(*) AS rides, avg(fare_amount) AS avg_fare
    FROM rides
    WHERE ends_inside
    GROUP BY ALL
)
SELECT pickup_month,
    (row_number() OVER (PARTITION BY pickup_month ORDER BY rides DESC, from_x, from_y, to_x, to_y))::INT AS route_rank,
    * EXCLUDE (pickup_month)
FROM routes
QUALIFY route_rank <= 10
