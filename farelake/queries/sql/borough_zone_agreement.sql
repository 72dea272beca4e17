-- uses: zoned_rides
SELECT borough_approximation AS borough, pickup_zone AS zone, count(*) AS rides,
    count(DISTINCT pickup_location_id) AS pickup_points, starts_with(pickup_zone, borough_approximation) AS agrees
FROM zoned_rides
GROUP BY ALL
