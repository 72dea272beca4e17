-- uses: rides
SELECT a.ride_id, count(*) AS partners,
    first(b.ride_id ORDER BY abs(a.pickup_second - b.pickup_second), b.ride_id) AS best_partner_id,
    min(abs(a.pickup_second - b.pickup_second))::INT AS gap_seconds
FROM rides a
JOIN rides b ON b.pickup_second BETWEEN a.pickup_second - 180 AND a.pickup_second + 180
WHERE a.ends_inside AND b.ends_inside AND a.ride_id <> b.ride_id
    AND list_distance(
        [84 * a.pickup_longitude, 111 * a.pickup_latitude], [84 * b.pickup_longitude, 111 * b.pickup_latitude]
    ) <= 0.2
    AND list_distance(
        [84 * a.dropoff_longitude, 111 * a.dropoff_latitude], [84 * b.dropoff_longitude, 111 * b.dropoff_latitude]
    ) <= 0.5
GROUP BY a.ride_id
