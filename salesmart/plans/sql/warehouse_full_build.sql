WITH dimension_rows(table_name, row_key) AS (
    SELECT 'dim_customer', customer_id FROM (SELECT DISTINCT * FROM customers)
    UNION ALL
    SELECT 'dim_seller', seller_id FROM (SELECT DISTINCT * FROM sellers)
    UNION ALL
    SELECT 'dim_product', product_id FROM products
    GROUP BY product_id, product_category_name, product_name_lenght, product_description_lenght
    UNION ALL
    SELECT 'dim_date', strftime(order_purchase_timestamp, '%Y%m%d') FROM shop_orders
    GROUP BY order_purchase_timestamp
)
SELECT table_name, row_key, count(*) AS row_count, NULL::DOUBLE AS sales_amount
FROM dimension_rows GROUP BY table_name, row_key
UNION ALL
SELECT 'fact_sales', order_id, count(*), coalesce(sum((sales_amount::VARCHAR::DECIMAL(18, 2) * 100)::BIGINT), 0) / 100
FROM all_facts GROUP BY order_id
