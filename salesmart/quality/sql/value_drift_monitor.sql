WITH dated AS (
    SELECT *, date_trunc('month', order_purchase_timestamp) AS month
    FROM merged_orders WHERE order_purchase_timestamp IS NOT NULL
), cells(month, column_name, value) AS (
    SELECT month, 'order_status', order_status FROM dated
    UNION ALL SELECT month, 'customer_state', customer_state
    FROM dated LEFT JOIN merged_customers USING (customer_id)
    UNION ALL SELECT month, 'payment_type', payment_type
    FROM dated JOIN order_payments USING (order_id)
    UNION ALL SELECT month, 'payment_installments', payment_installments::VARCHAR
    FROM dated JOIN order_payments USING (order_id)
    UNION ALL SELECT month, 'product_category_name', product_category_name
    FROM dated JOIN order_items USING (order_id) LEFT JOIN merged_products USING (product_id)
), shares AS (
    SELECT month, column_name, value, count(*) AS n,
        count(*) / sum(count(*)) OVER (PARTITION BY month, column_name) AS share
    FROM cells GROUP BY month, column_name, value
)
SELECT strftime(s.month, '%Y-%m') AS purchase_month, s.column_name, sum(s.n)::BIGINT AS row_count,
    sum(greatest(s.share - coalesce(b.share, 0), 0)) AS shifted_share,
    coalesce(sum(s.share) FILTER (b.share IS NULL), 0) AS new_share
FROM shares s
LEFT JOIN shares b ON b.month + INTERVAL 1 MONTH = s.month AND b.column_name = s.column_name
    AND b.value IS NOT DISTINCT FROM s.value
WHERE s.month - INTERVAL 1 MONTH IN (SELECT month FROM shares WHERE column_name = s.column_name)
GROUP BY s.month, s.column_name
