-- uses: rides
WITH pickups AS (
    SELECT floor(pickup_longitude * 100)::INT AS cell_x, floor(pickup_latitude * 100)::INT AS cell_y,
        pickup_second AS moment, min(ride_id) AS next_ride_id
    FROM rides
    GROUP BY ALL
), dropoffs AS (
    SELECT ride_id, floor(dropoff_longitude * 100)::INT AS cell_x, floor(dropoff_latitude * 100)::INT AS cell_y,
        pickup_second + 900 AS moment
    FROM rides
    WHERE ends_inside
)
SELECT ride_id, d.cell_x, d.cell_y, next_ride_id, p.moment - d.moment AS wait_seconds
FROM dropoffs d
ASOF LEFT JOIN pickups p ON p.cell_x = d.cell_x AND p.cell_y = d.cell_y AND d.moment <= p.moment
