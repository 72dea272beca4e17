-- uses: rides, all_endpoints
SELECT r.*, p.location_id AS pickup_location_id, p.zone AS pickup_zone,
    d.location_id AS dropoff_location_id, d.zone AS dropoff_zone
FROM rides r
JOIN all_endpoints p ON p.ride_id = r.ride_id AND p.endpoint = 'pickup'
JOIN all_endpoints d ON d.ride_id = r.ride_id AND d.endpoint = 'dropoff'
