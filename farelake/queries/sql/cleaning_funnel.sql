-- uses: staged_events
WITH loads AS (
    SELECT make_timestamp(epoch_us(ingestion_timestamp))::DATE AS ingestion_date, count(*) AS staged
    FROM rides_staging
    GROUP BY ALL
)
SELECT ingestion_date, staged, staged - count(ingestion_timestamp) AS duplicates,
    count(*) FILTER (reason LIKE 'missing%') AS incomplete,
    count(*) FILTER (reason = 'unreadable_time') AS unreadable_time,
    count(*) FILTER (reason = 'out_of_bounds') AS out_of_bounds,
    count(ingestion_timestamp) FILTER (reason IS NULL) AS kept,
    count(*) FILTER (reason IS NULL AND fare_amount <= 0) AS fares_nulled,
    count(*) FILTER (reason IS NULL AND passenger_count <= 0) AS passengers_nulled
FROM loads
LEFT JOIN staged_events ON make_timestamp(epoch_us(ingestion_timestamp))::DATE = ingestion_date
GROUP BY ingestion_date, staged
