-- uses: all_endpoints
SELECT location_id, longitude, latitude, zone AS borough_approximation, NOT bool_or(is_staged) AS is_new
FROM all_endpoints
GROUP BY ALL
