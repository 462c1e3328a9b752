WITH trips AS (
    SELECT freight_value, 2 * 6371 * asin(sqrt(
        sin(radians(b.lat - a.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ^ 2
    )) AS km
    FROM order_items
    LEFT JOIN merged_orders USING (order_id)
    LEFT JOIN merged_customers USING (customer_id)
    LEFT JOIN merged_sellers USING (seller_id)
    LEFT JOIN located_prefixes a ON a.zip_code_prefix = seller_zip_code_prefix
    LEFT JOIN located_prefixes b ON b.zip_code_prefix = customer_zip_code_prefix
    WHERE freight_value IS NOT NULL
)
SELECT (floor(km / 100) * 100)::INT AS band_km, count(*) AS items, avg(km) AS mean_km,
    avg(freight_value) AS mean_freight
FROM trips GROUP BY ALL
