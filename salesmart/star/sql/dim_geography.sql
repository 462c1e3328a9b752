WITH mentions AS (
    SELECT geolocation_zip_code_prefix AS zip_code_prefix, geolocation_city AS city,
        geolocation_state AS state, count(*) AS n
    FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY ALL
), places AS (
    SELECT * FROM mentions WHERE city IS NOT NULL AND state IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY zip_code_prefix ORDER BY n DESC, city, state) = 1
)
SELECT zip_code_prefix, coalesce(points, 0) AS points, lat, lng, city, state
FROM (SELECT DISTINCT zip_code_prefix FROM mentions)
LEFT JOIN located_prefixes USING (zip_code_prefix)
LEFT JOIN places USING (zip_code_prefix)
