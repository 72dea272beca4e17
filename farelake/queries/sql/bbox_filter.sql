-- uses: rides
SELECT ride_id, pickup_date, pickup_longitude, pickup_latitude, borough_approximation, fare_amount
FROM rides
WHERE pickup_longitude BETWEEN -74.05 AND -73.75 AND pickup_latitude BETWEEN 40.58 AND 40.90
