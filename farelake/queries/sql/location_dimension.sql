-- uses: all_endpoints
SELECT DISTINCT location_id, longitude, latitude, zone AS borough_approximation FROM all_endpoints WHERE is_staged
