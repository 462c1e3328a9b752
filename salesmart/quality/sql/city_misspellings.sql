WITH names AS (
    SELECT state, city_key, sum(row_count)::BIGINT AS row_count FROM city_spellings GROUP BY ALL
)
SELECT rare.*, common.city_key AS meant_key, common.row_count AS meant_rows
FROM names rare
JOIN names common ON rare.state IS NOT DISTINCT FROM common.state
    AND common.row_count >= 10 * rare.row_count
    AND damerau_levenshtein(rare.city_key, common.city_key) = 1
QUALIFY row_number() OVER (
    PARTITION BY rare.state, rare.city_key ORDER BY meant_rows DESC, meant_key
) = 1
