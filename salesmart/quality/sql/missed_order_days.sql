WITH logged AS (
    SELECT order_id, min(order_purchase_timestamp)::DATE AS purchase_date
    FROM order_changes WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT purchase_date, count(*) AS orders, count(*) - count(o.order_id) AS missed
FROM logged LEFT JOIN merged_orders o ON o.order_id = logged.order_id
GROUP BY purchase_date HAVING missed > 0
