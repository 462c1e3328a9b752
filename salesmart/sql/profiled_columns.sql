WITH source_rows AS (
    SELECT 'shop_orders' AS table_name, * FROM shop_orders
    UNION ALL BY NAME SELECT 'order_items' AS table_name, * FROM order_items
    UNION ALL BY NAME SELECT 'order_payments' AS table_name, * FROM order_payments
    UNION ALL BY NAME SELECT 'order_reviews' AS table_name, * FROM order_reviews
    UNION ALL BY NAME SELECT 'customers' AS table_name, * FROM customers
    UNION ALL BY NAME SELECT 'sellers' AS table_name, * FROM sellers
    UNION ALL BY NAME SELECT 'products' AS table_name, * FROM products
    UNION ALL BY NAME SELECT 'geolocation' AS table_name, * FROM geolocation
    UNION ALL BY NAME SELECT 'category_translation' AS table_name, * FROM category_translation
), cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM source_rows)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
)
SELECT table_name, column_name,
    count(cells.table_name) AS row_count,
    count(cells.table_name) - count(cell) AS null_values,
    count(DISTINCT cell) AS distinct_values,
    if(kind = 'text', count(*) FILTER (regexp_full_match(cell, '[ \t\r\n]*')), NULL)
        AS blank_values,
    max(length(if(kind = 'text', cell, NULL)))::INT AS max_length,
    min(if(kind IN ('int', 'double'), cell, NULL)::DOUBLE) AS min_number,
    max(if(kind IN ('int', 'double'), cell, NULL)::DOUBLE) AS max_number,
    min(if(kind = 'time', cell, NULL)::TIMESTAMP) AS min_time,
    max(if(kind = 'time', cell, NULL)::TIMESTAMP) AS max_time
FROM declared_columns LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, kind
