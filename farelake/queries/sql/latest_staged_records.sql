-- uses: staged_copies
SELECT source_file, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
    pickup_longitude, pickup_latitude, rate_code_id, store_and_fwd_flag, dropoff_longitude, dropoff_latitude,
    payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
    ingestion_timestamp
FROM staged_copies
QUALIFY row_number() OVER (
    PARTITION BY pickup_datetime, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
        passenger_count, fare_amount
    ORDER BY ingestion_timestamp DESC, source_file DESC, vendor_id DESC, dropoff_datetime DESC, trip_distance DESC,
        rate_code_id DESC, store_and_fwd_flag DESC, payment_type DESC, extra DESC, mta_tax DESC, tip_amount DESC,
        tolls_amount DESC, improvement_surcharge DESC, total_amount DESC
) = 1
