WITH pooled(state, city) AS (
    SELECT customer_state, customer_city FROM customers
    UNION ALL SELECT seller_state, seller_city FROM sellers
    UNION ALL SELECT geolocation_state, geolocation_city FROM geolocation
)
FROM (
    SELECT upper(trim(state, ' ')) AS state, city, count(*) AS row_count,
        trim(regexp_replace(lower(strip_accents(city)), '[^\pL\p{Nd}]+', ' ', 'g')) AS city_key
    FROM pooled GROUP BY ALL
) WHERE city_key <> ''
