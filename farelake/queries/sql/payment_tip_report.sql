-- uses: staged_copies, rides
WITH chosen AS (
    SELECT DISTINCT ON (ride_id) ride_id, lower(trim(payment_type, ' ')) AS written, greatest(tip_amount, 0) AS tip
    FROM staged_copies
    WHERE payment_type IS NOT NULL
    ORDER BY ingestion_timestamp DESC, payment_type, tip DESC
)
SELECT pickup_month, if(written = '', 'unknown', written) AS payment, count(*) AS rides,
    count(*) FILTER (tip > 0) AS tipped_rides, sum(fare_amount) AS fare_revenue, sum(tip) AS tip_total,
    tip_total / fare_revenue AS tip_rate
FROM rides JOIN chosen USING (ride_id)
WHERE fare_amount IS NOT NULL
GROUP BY pickup_month, payment
