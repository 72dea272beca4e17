-- uses: timed_trips
SELECT borough_approximation, hour(pickup_time)::INT AS pickup_hour, count(*) AS trips,
    quantile_disc(duration, 0.5) AS median_seconds, avg(duration) / 60 AS avg_minutes,
    3600 * sum(km) / sum(duration) AS speed_kmh
FROM timed_trips
GROUP BY ALL
