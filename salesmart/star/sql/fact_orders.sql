WITH sold AS (
    SELECT order_id, count(*) AS n, sum(price_cents) AS price, sum(freight_cents) AS freight
    FROM items_in_cents GROUP BY order_id
), paid AS (
    SELECT order_id, count(*) AS n, sum(payment_cents) AS cents
    FROM payments_in_cents GROUP BY order_id
), reviewed AS (
    SELECT order_id, count(*) AS n FROM order_reviews GROUP BY order_id
)
SELECT order_id, customer_id, strftime(order_purchase_timestamp, '%Y%m%d') AS date_id,
    coalesce(sold.n, 0) AS items,
    coalesce(paid.n, 0) AS payments,
    coalesce(reviewed.n, 0) AS reviews,
    coalesce(price, 0) / 100 AS sales_amount,
    coalesce(freight, 0) / 100 AS freight_value,
    coalesce(cents, 0) / 100 AS paid_amount,
    last_score,
    (order_delivered_customer_date::DATE - order_purchase_timestamp::DATE)::INT AS delivery_days
FROM merged_orders
LEFT JOIN sold USING (order_id)
LEFT JOIN paid USING (order_id)
LEFT JOIN reviewed USING (order_id)
LEFT JOIN latest_scores USING (order_id)
