-- uses: rides
SELECT ride_id, pickup_month, borough_approximation, fare_amount,
    count(*) OVER stratum / ceil(count(*) OVER stratum / 100) AS sample_weight
FROM rides
WINDOW stratum AS (PARTITION BY pickup_month, borough_approximation)
QUALIFY row_number() OVER (stratum ORDER BY ride_id) <= ceil(count(*) OVER stratum / 100)
