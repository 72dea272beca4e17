-- uses: all_endpoints
SELECT location_id, longitude, latitude,
    count(*) FILTER (endpoint = 'pickup') AS pickups,
    count(*) FILTER (endpoint = 'dropoff') AS dropoffs,
    if(count(DISTINCT endpoint) = 2, 'both', min(endpoint)) AS role
FROM all_endpoints
WHERE is_staged
GROUP BY location_id, longitude, latitude
