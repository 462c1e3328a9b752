SELECT table_name, column_name, ordinal_position AS place,
    CASE data_type
        WHEN 'VARCHAR' THEN 'text' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' ELSE 'time'
    END AS kind
FROM information_schema.columns
WHERE table_name IN (
    'shop_orders', 'order_items', 'order_payments', 'order_reviews', 'customers', 'sellers',
    'products', 'geolocation', 'category_translation'
)
