-- uses: rides
SELECT coalesce(r.pickup_month, 'ALL') AS pickup_month, coalesce(r.borough_approximation,
    'ALL') AS borough_approximation,
    count(*) AS rides, count(DISTINCT pickup_date) AS active_days, sum(fare_amount) AS fare_revenue,
    avg(fare_amount) AS avg_fare, sum(trip_distance_km) AS distance_km
FROM rides r
GROUP BY CUBE (r.pickup_month, r.borough_approximation)
HAVING count(*) > 0
