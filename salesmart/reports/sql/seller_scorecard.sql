WITH sold AS (
    SELECT * FROM items_in_cents JOIN merged_orders USING (order_id) WHERE seller_id IS NOT NULL
), order_scores AS (
    SELECT order_id, avg(review_score) AS score
    FROM order_reviews WHERE review_score BETWEEN 1 AND 5 GROUP BY order_id
), seller_scores AS (
    SELECT seller_id, avg(score) AS mean_score
    FROM (SELECT DISTINCT seller_id, order_id FROM sold) JOIN order_scores USING (order_id)
    GROUP BY seller_id
)
SELECT seller_id, count(*) AS items, count(DISTINCT order_id) AS orders,
    sum(price_cents) / 100 AS sales_amount,
    avg((order_delivered_carrier_date > shipping_limit_date)::INT) AS late_handover_share,
    any_value(mean_score) AS mean_score
FROM sold LEFT JOIN seller_scores USING (seller_id)
GROUP BY seller_id
