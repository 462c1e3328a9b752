-- The distinct values by which each table's rows can be referred to.
FROM (
    SELECT 'shop_orders', order_id FROM shop_orders
    UNION SELECT 'customers', customer_id FROM customers
    UNION SELECT 'products', product_id FROM products
    UNION SELECT 'sellers', seller_id FROM sellers
    UNION SELECT 'category_translation', product_category_name FROM category_translation
    UNION SELECT 'geolocation', geolocation_zip_code_prefix FROM geolocation
) AS parent(name, known)
