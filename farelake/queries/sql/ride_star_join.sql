-- uses: zoned_rides
SELECT ride_id, pickup_date, pickup_location_id, pickup_zone, dropoff_location_id, dropoff_zone, fare_amount
FROM zoned_rides
