-- uses: all_days, daily_metrics
SELECT merged.* EXCLUDE (with_delta), coalesce(earlier.total_rides, 0) AS rides_before,
    earlier.total_fare_revenue AS revenue_before
FROM all_days merged
LEFT JOIN daily_metrics earlier ON earlier.pickup_date = merged.pickup_date
WHERE with_delta AND merged.total_rides > rides_before
