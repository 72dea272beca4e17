-- Every row of staging and of the next load, with all that follows from its event.
WITH loads AS (
    SELECT *, false AS is_delta FROM rides_staging
    UNION ALL BY NAME
    SELECT *, true AS is_delta FROM staging_delta
), tidy AS (
    SELECT is_delta, source_file, ingestion_timestamp, pickup_datetime, dropoff_datetime, passenger_count,
        vendor_id, rate_code_id, store_and_fwd_flag, payment_type,
        list_transform(
            [COLUMNS('itude$|_amount$|^extra$|^mta_tax$|_surcharge$|^trip_distance$')],
            lambda x: CASE WHEN x = 0 THEN 0 WHEN isfinite(x) THEN x END
        )[1] AS '\0'
    FROM loads
), timed AS (
    SELECT *,
        list_transform([pickup_datetime, dropoff_datetime], lambda written: CASE
            WHEN regexp_matches(written, '^\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND written[:4] > '0000'
            THEN try_cast(written[:19] AS TIMESTAMP)
        END) AS times,
        list_transform(
            [pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, passenger_count, fare_amount],
            lambda x: coalesce(regexp_replace(x::VARCHAR, '\.0$', ''), '')
        ) AS spelled,
        (pickup_longitude - dropoff_longitude) * cos(radians(pickup_latitude)) AS east,
        pickup_latitude - dropoff_latitude AS north
    FROM tidy
)
SELECT * EXCLUDE (times, spelled, east, north),
    md5(array_to_string([coalesce(pickup_datetime, '')] || spelled, '-')) AS ride_id,
    times[1] AS pickup_time,
    times[2] AS dropoff_time,
    round(try_cast(printf('%.14e', 111 * sqrt(north ** 2 + east ** 2)) AS DECIMAL(38, 18)), 2)::DOUBLE AS km,
    pickup_longitude BETWEEN -74.3 AND -73.7 AND pickup_latitude BETWEEN 40.5 AND 40.9 AS starts_inside,
    dropoff_longitude BETWEEN -74.3 AND -73.7 AND dropoff_latitude BETWEEN 40.5 AND 40.9 AS ends_inside,
    east IS NOT NULL AND north IS NOT NULL AS has_coordinates,
    coalesce(list_filter(
        -- The borough boxes in order of precedence: name, west, east, south, north.
        [
            ('Manhattan', -74.02, -73.93, 40.70, 40.82),
            ('Brooklyn', -74.03, -73.92, 40.58, 40.70),
            ('Bronx', -73.93, -73.83, 40.79, 40.87),
            ('Queens', -73.97, -73.82, 40.65, 40.80),
            ('Staten Island', -74.26, -74.05, 40.51, 40.65)
        ],
        lambda box: pickup_longitude BETWEEN box[2] AND box[3] AND pickup_latitude BETWEEN box[4] AND box[5]
    )[1][1], 'Unknown') AS borough_approximation
FROM timed
