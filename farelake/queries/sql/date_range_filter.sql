-- uses: rides
SELECT ride_id, pickup_datetime, pickup_date, borough_approximation, fare_amount, trip_distance_km
FROM rides
WHERE pickup_month = '2015-01'
