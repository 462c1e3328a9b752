WITH states AS (
    SELECT *, NULL::TIMESTAMP AS valid_from FROM merged_sellers
    UNION ALL
    SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state, changed_at
    FROM seller_changes WHERE seller_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY seller_id, changed_at ORDER BY change_id DESC) = 1
), versions AS (
    SELECT *, [seller_zip_code_prefix, seller_city, seller_state] AS address FROM states
    QUALIFY address IS DISTINCT FROM
        lag(address) OVER (PARTITION BY seller_id ORDER BY valid_from NULLS FIRST)
)
SELECT seller_id, (row_number() OVER w)::INT AS version, seller_zip_code_prefix, seller_city,
    seller_state, valid_from, lead(valid_from) OVER w AS valid_to, valid_to IS NULL AS is_current
FROM versions
WINDOW w AS (PARTITION BY seller_id ORDER BY valid_from NULLS FIRST)
