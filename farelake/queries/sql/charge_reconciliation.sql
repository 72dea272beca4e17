-- uses: staged_copies
WITH gaps AS (
    SELECT coalesce(nullif(upper(trim(vendor_id, ' ')), ''), 'UNKNOWN') AS vendor,
        list_sum(list_transform(
            [total_amount, -fare_amount, -extra, -mta_tax, -tip_amount, -tolls_amount, -improvement_surcharge],
            lambda amount: round(amount::VARCHAR::DECIMAL(38, 18), 2)
        )) AS gap
    FROM (SELECT DISTINCT * EXCLUDE (source_file, ingestion_timestamp)
FROM staged_copies WHERE total_amount IS NOT NULL)
)
SELECT vendor, count(*) AS records, count(*) FILTER (gap > 0) AS overcharged, count(*) FILTER (gap < 0) AS undercharged,
    (100 * sum(gap))::BIGINT AS net_gap_cents
FROM gaps
GROUP BY vendor
