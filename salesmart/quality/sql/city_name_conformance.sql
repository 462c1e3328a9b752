SELECT *,
    first(city) OVER (PARTITION BY state, city_key ORDER BY row_count DESC, city) AS canonical_city
FROM city_spellings
