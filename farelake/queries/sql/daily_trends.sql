-- uses: rides
WITH days AS (SELECT borough_approximation, pickup_date, count(*) AS n, sum(fare_amount) AS revenue
FROM rides GROUP BY ALL)
SELECT borough_approximation, d.pickup_date, d.n AS rides,
    coalesce(max(e.n) FILTER (e.pickup_date = d.pickup_date - 7), 0) AS rides_week_before,
    sum(e.n) FILTER (e.pickup_date > d.pickup_date - 7) / 7 AS rides_7d_avg,
    d.n / nullif(rides_week_before, 0) AS week_ratio,
    coalesce(sum(e.revenue) FILTER (last_day(e.pickup_date) = last_day(d.pickup_date)), 0) AS revenue_month_to_date
FROM days d
JOIN days e USING (borough_approximation)
WHERE e.pickup_date <= d.pickup_date
GROUP BY borough_approximation, d.pickup_date, d.n
