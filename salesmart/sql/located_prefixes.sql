SELECT geolocation_zip_code_prefix AS zip_code_prefix, count(*) AS points,
    median(geolocation_lat) AS lat, median(geolocation_lng) AS lng
FROM geolocation
WHERE geolocation_zip_code_prefix IS NOT NULL
    AND abs(geolocation_lat) <= 90 AND abs(geolocation_lng) <= 180
GROUP BY ALL
