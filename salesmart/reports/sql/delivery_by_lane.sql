WITH trips AS (
    SELECT DISTINCT order_id, seller_state, customer_state,
        (order_delivered_customer_date::DATE - order_purchase_timestamp::DATE)::INT AS days,
        order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS is_late
    FROM merged_orders
    JOIN order_items USING (order_id)
    JOIN merged_customers USING (customer_id)
    JOIN merged_sellers USING (seller_id)
    WHERE order_delivered_customer_date >= order_purchase_timestamp
        AND seller_state IS NOT NULL AND customer_state IS NOT NULL
)
SELECT seller_state, customer_state, count(*) AS orders, avg(days) AS mean_days,
    list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
    list(days ORDER BY days)[(count(*) * 9 + 9) // 10] AS p90_days,
    count(*) FILTER (is_late) AS late_orders
FROM trips GROUP BY seller_state, customer_state
