WITH keyed(table_name, row_key, whole) AS (
    SELECT 'shop_orders', [order_id], t::VARCHAR FROM shop_orders t
    UNION ALL SELECT 'order_items', [order_id, order_item_id], t::VARCHAR FROM order_items t
    UNION ALL SELECT 'order_payments', [order_id, payment_sequential::VARCHAR], t::VARCHAR
        FROM order_payments t
    UNION ALL SELECT 'order_reviews', [review_id], t::VARCHAR FROM order_reviews t
    UNION ALL SELECT 'customers', [customer_id], t::VARCHAR FROM customers t
    UNION ALL SELECT 'sellers', [seller_id], t::VARCHAR FROM sellers t
    UNION ALL SELECT 'products', [product_id], t::VARCHAR FROM products t
    UNION ALL SELECT 'category_translation', [product_category_name], t::VARCHAR
        FROM category_translation t
), per_key AS (
    SELECT table_name, list_count(row_key) = len(row_key) AS is_known, count(*) AS n,
        count(DISTINCT whole) AS variants
    FROM keyed GROUP BY table_name, row_key
    UNION ALL
    SELECT DISTINCT table_name, false, 0, 0 FROM declared_columns WHERE table_name <> 'geolocation'
)
SELECT table_name, sum(n)::BIGINT AS row_count,
    sum(if(is_known, 0, n))::BIGINT AS null_key_rows,
    count(*) FILTER (is_known) AS distinct_keys,
    count(*) FILTER (is_known AND n > 1) AS repeated_keys,
    count(*) FILTER (is_known AND variants > 1) AS conflicting_keys,
    sum(n - variants)::BIGINT AS surplus_copies
FROM per_key GROUP BY table_name
