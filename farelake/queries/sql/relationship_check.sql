-- uses: all_endpoints, location_dimension
SELECT ride_id, endpoint, longitude, latitude
FROM all_endpoints ANTI JOIN location_dimension USING (longitude, latitude)
