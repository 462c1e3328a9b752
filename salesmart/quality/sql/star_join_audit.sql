WITH matches(dimension, is_null, n) AS (
    SELECT 'dim_customer', f.customer_id IS NULL, (
        SELECT count(*) FROM (SELECT DISTINCT * FROM customers) WHERE customer_id = f.customer_id
    ) FROM all_facts f
    UNION ALL SELECT 'dim_seller', f.seller_id IS NULL, (
        SELECT count(*) FROM (SELECT DISTINCT * FROM sellers) WHERE seller_id = f.seller_id
    ) FROM all_facts f
    UNION ALL SELECT 'dim_product', f.product_id IS NULL, (
        SELECT count(*) FROM (
            SELECT DISTINCT product_id, product_category_name, COLUMNS('.*_lenght') FROM products
        ) WHERE product_id = f.product_id
    ) FROM all_facts f
    UNION ALL SELECT 'dim_date', f.date_id IS NULL, (
        SELECT count(DISTINCT order_purchase_timestamp) FROM shop_orders
        WHERE order_purchase_timestamp = f.date_id
    ) FROM all_facts f
)
SELECT dimension, count(n) AS fact_rows, count(*) FILTER (is_null) AS null_key_facts,
    count(*) FILTER (n = 0 AND NOT is_null) AS unmatched_facts,
    count(*) FILTER (n > 1) AS multiplied_facts, coalesce(sum(n), 0)::BIGINT AS joined_rows
FROM (SELECT unnest(['dim_customer', 'dim_seller', 'dim_product', 'dim_date']) AS dimension)
LEFT JOIN matches USING (dimension)
GROUP BY dimension
