SELECT
    (order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INT AS days_late,
    count(*) AS orders, avg(last_score) AS mean_score, avg((last_score <= 2)::INT) AS low_share
FROM merged_orders JOIN latest_scores USING (order_id)
GROUP BY ALL
