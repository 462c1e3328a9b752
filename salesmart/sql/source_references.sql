-- Every value by which a source row refers to another table.
FROM (
    SELECT 'order_items', 'order_id', 'shop_orders', order_id FROM order_items
    UNION ALL SELECT 'order_payments', 'order_id', 'shop_orders', order_id FROM order_payments
    UNION ALL SELECT 'order_reviews', 'order_id', 'shop_orders', order_id FROM order_reviews
    UNION ALL SELECT 'shop_orders', 'customer_id', 'customers', customer_id FROM shop_orders
    UNION ALL SELECT 'order_items', 'product_id', 'products', product_id FROM order_items
    UNION ALL SELECT 'order_items', 'seller_id', 'sellers', seller_id FROM order_items
    UNION ALL SELECT 'products', 'product_category_name', 'category_translation',
        product_category_name FROM products
    UNION ALL SELECT 'customers', 'customer_zip_code_prefix', 'geolocation',
        customer_zip_code_prefix FROM customers
    UNION ALL SELECT 'sellers', 'seller_zip_code_prefix', 'geolocation',
        seller_zip_code_prefix FROM sellers
) AS child(child_table, column_name, parent_table, link)
