-- uses: all_rides
SELECT ride_id, pickup_date, borough_approximation, fare_amount, trip_distance_km,
    greatest(last_staged, last_in_delta) AS ingestion_timestamp,
    CASE WHEN last_staged IS NULL THEN 'inserted' WHEN last_in_delta > last_staged THEN 'updated' ELSE 'unchanged' END
        AS merge_action
FROM all_rides
