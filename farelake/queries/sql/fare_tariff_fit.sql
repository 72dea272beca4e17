-- uses: rides
SELECT borough_approximation, count(*) AS rides,
    if(count(DISTINCT km) > 1, regr_intercept(fare_amount, km), NULL) AS base_fare,
    if(count(DISTINCT km) > 1, regr_slope(fare_amount, km), NULL) AS per_km,
    if(count(DISTINCT km) > 1 AND count(DISTINCT fare_amount) > 1, corr(fare_amount, km) ** 2, NULL) AS r_squared
FROM (SELECT *, trip_distance_km AS km FROM rides)
WHERE fare_amount IS NOT NULL AND km > 0 AND ends_inside
GROUP BY borough_approximation
