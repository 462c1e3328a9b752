WITH landed(table_name, row_key, cells) AS (
    SELECT 'shop_orders', order_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM shop_orders
    UNION ALL SELECT 'order_items', order_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM order_items
    UNION ALL SELECT 'order_payments', order_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM order_payments
    UNION ALL SELECT 'order_reviews', order_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM order_reviews
    UNION ALL SELECT 'customers', customer_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM customers
    UNION ALL SELECT 'sellers', seller_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM sellers
    UNION ALL SELECT 'products', product_id, [UNPACK(COLUMNS(*)::VARCHAR)] FROM products
)
SELECT table_name, row_key, count(*) AS row_count,
    sum(len(cells) - list_count(cells))::BIGINT AS null_fields
FROM landed GROUP BY ALL
