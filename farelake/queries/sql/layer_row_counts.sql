-- uses: rides, location_dimension
SELECT 'rides_staging' AS relation_name, count(*) AS row_count FROM rides_staging
UNION ALL SELECT unnest(['silver_rides', 'fact_rides']), count(*) FROM rides
UNION ALL SELECT 'location_dimension', count(*) FROM location_dimension
UNION ALL SELECT 'daily_metrics', count(DISTINCT pickup_date) FROM rides
