WITH homes AS (
    SELECT zip_code_prefix, lat, lng, count(*) AS customers
    FROM merged_customers JOIN located_prefixes ON zip_code_prefix = customer_zip_code_prefix
    GROUP BY ALL
), shops AS (
    SELECT lat, lng
    FROM merged_sellers JOIN located_prefixes ON zip_code_prefix = seller_zip_code_prefix
), distances AS (
    SELECT zip_code_prefix, customers, 2 * 6371 * asin(sqrt(
        sin(radians(b.lat - a.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ^ 2
    )) AS km
    FROM homes a LEFT JOIN shops b ON b.lat BETWEEN a.lat - 1 AND a.lat + 1
)
SELECT zip_code_prefix, customers, count(*) FILTER (km <= 50) AS sellers_in_reach,
    min(km) FILTER (km <= 50) AS nearest_km
FROM distances GROUP BY ALL
