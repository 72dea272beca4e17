-- uses: rides
SELECT borough_approximation,
    list_max(list_filter([0, 1, 2, 5, 10, 20, 50], lambda km: km <= trip_distance_km)) AS band_from_km,
    count(*) AS rides, avg(fare_amount) AS avg_fare, median(fare_amount) AS median_fare,
    sum(fare_amount) / nullif(sum(trip_distance_km), 0) AS fare_per_km
FROM rides
WHERE fare_amount IS NOT NULL
GROUP BY ALL
