-- uses: rides
SELECT DISTINCT ON (borough_approximation, pickup_date) borough_approximation, pickup_date,
    count(*) OVER (PARTITION BY borough_approximation ORDER BY pickup_second RANGE 899 PRECEDING) AS peak_rides,
    strftime(pickup_time, '%Y-%m-%d %H:%M:%S') AS peak_time
FROM rides
ORDER BY peak_rides DESC, peak_time
