-- uses: staged_copies
SELECT DISTINCT pickup_datetime, dropoff_datetime, pickup_longitude, pickup_latitude, dropoff_longitude,
    dropoff_latitude, borough_approximation, km, pickup_time,
    date_diff('second', pickup_time, dropoff_time) AS duration
FROM staged_copies
WHERE starts_inside AND ends_inside AND duration BETWEEN 60 AND 10800
