-- uses: rides
WITH days AS (
    SELECT pickup_date, count(*) AS rides, list_sort(list(floor(epoch(first_staged))::BIGINT - pickup_second)) AS lags
    FROM rides
    GROUP BY pickup_date
)
SELECT pickup_date, rides, len(list_filter(lags, lambda seconds: seconds > 86400)) AS late_rides,
    lags[(50 * rides + 99) // 100] AS median_lag_seconds, lags[(95 * rides + 99) // 100] AS p95_lag_seconds,
    lags[rides] AS max_lag_seconds
FROM days
