WITH buyers AS (
    SELECT customer_unique_id, max(order_purchase_timestamp)::DATE AS latest,
        count(DISTINCT order_id) AS orders, coalesce(sum(price_cents), 0) AS cents
    FROM orders_with_buyer LEFT JOIN items_in_cents USING (order_id)
    GROUP BY customer_unique_id
)
SELECT customer_unique_id, (max(latest) OVER () - latest)::INT AS recency_days, orders,
    cents / 100 AS spend,
    (1 + 5 * (rank() OVER (ORDER BY latest) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY cents) - 1) // count(*) OVER ())::INT AS spend_score
FROM buyers
