-- uses: rides
SELECT pickup_date, make_timestamp(epoch_us(first_staged))::DATE AS known_from,
    lead(known_from) OVER history AS known_until, (sum(count(*)) OVER history)::BIGINT AS total_rides,
    sum(sum(fare_amount)) OVER history AS fare_revenue
FROM rides
GROUP BY pickup_date, known_from
WINDOW history AS (PARTITION BY pickup_date ORDER BY known_from)
