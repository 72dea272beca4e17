-- uses: rides
WITH RECURSIVE links AS (
    SELECT a.ride_id, b.ride_id AS other
    FROM rides a
    JOIN rides b ON b.pickup_second BETWEEN a.pickup_second - 2 AND a.pickup_second + 2
    WHERE coalesce(a.fare_amount, 0) - coalesce(b.fare_amount, 0) = 0
        AND list_distance(
            [84 * a.pickup_longitude, 111 * a.pickup_latitude], [84 * b.pickup_longitude, 111 * b.pickup_latitude]
        ) <= 0.015
        AND list_distance(
            [84 * a.dropoff_longitude, 111 * a.dropoff_latitude], [84 * b.dropoff_longitude, 111 * b.dropoff_latitude]
        ) <= 0.015
), chains AS (
    SELECT ride_id, other FROM links
    UNION
    SELECT chains.ride_id, links.other FROM chains JOIN links ON links.ride_id = chains.other
)
SELECT ride_id, min(other) AS group_id, count(*) AS group_size FROM chains GROUP BY ride_id HAVING group_size > 1
