-- The number of rows of each table and key value in the slice of each purchase day.
WITH dated AS (
    SELECT *, order_purchase_timestamp::DATE AS day
    FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL
), linked AS (
    SELECT day, 'order_items' AS table_name, order_id AS row_key FROM dated
    UNION SELECT day, 'order_payments', order_id FROM dated
    UNION SELECT day, 'order_reviews', order_id FROM dated
    UNION SELECT day, 'customers', customer_id FROM dated
    UNION SELECT day, 'sellers', seller_id FROM dated JOIN order_items USING (order_id)
    UNION SELECT day, 'products', product_id FROM dated JOIN order_items USING (order_id)
)
SELECT day, table_name, row_key, row_count FROM linked JOIN source_keys USING (table_name, row_key)
UNION ALL
SELECT day, 'shop_orders', order_id, count(*) FROM dated GROUP BY day, order_id
