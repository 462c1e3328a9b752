-- The number of rows of each table and key value.
SELECT table_name, row_key, count(*) AS row_count
FROM (
    SELECT 'shop_orders' AS table_name, order_id AS row_key FROM shop_orders
    UNION ALL SELECT 'order_items', order_id FROM order_items
    UNION ALL SELECT 'order_payments', order_id FROM order_payments
    UNION ALL SELECT 'order_reviews', order_id FROM order_reviews
    UNION ALL SELECT 'customers', customer_id FROM customers
    UNION ALL SELECT 'sellers', seller_id FROM sellers
    UNION ALL SELECT 'products', product_id FROM products
)
GROUP BY ALL
