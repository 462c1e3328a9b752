WITH stored AS (
    SELECT strftime(date_id, '%Y-%m') AS purchase_month, sales_amount FROM all_facts
), restated AS (
    SELECT * FROM stored WHERE purchase_month IS DISTINCT FROM '2024-11'
    UNION ALL
    SELECT '2024-11', price
    FROM (SELECT DISTINCT * FROM shop_orders)
    JOIN (SELECT DISTINCT * FROM order_items) USING (order_id)
    JOIN (SELECT DISTINCT * FROM customers) USING (customer_id)
    JOIN (SELECT DISTINCT * FROM sellers) USING (seller_id)
    JOIN (SELECT DISTINCT * FROM products) USING (product_id)
    LEFT JOIN (SELECT DISTINCT * FROM order_payments) USING (order_id)
    LEFT JOIN (SELECT DISTINCT * FROM order_reviews) USING (order_id)
    WHERE strftime(order_purchase_timestamp, '%Y-%m') = '2024-11'
)
SELECT purchase_month,
    count(*) FILTER (NOT is_after) AS rows_before,
    count(*) FILTER (is_after) AS rows_after,
    coalesce(sum((sales_amount::VARCHAR::DECIMAL(18, 2) * 100)::BIGINT) FILTER (NOT is_after), 0) / 100 AS sales_before,
    coalesce(sum((sales_amount::VARCHAR::DECIMAL(18, 2) * 100)::BIGINT) FILTER (is_after), 0) / 100 AS sales_after
FROM (SELECT *, false AS is_after FROM stored UNION ALL SELECT *, true FROM restated)
GROUP BY purchase_month
