WITH built AS (
    SELECT order_id, count(*) AS fact_rows,
        coalesce(sum((sales_amount::VARCHAR::DECIMAL(18, 2) * 100)::BIGINT), 0) AS fact_cents
    FROM all_facts GROUP BY order_id
), sold AS (
    SELECT order_id, count(*) AS item_rows, sum(price_cents) AS cents
    FROM items_in_cents SEMI JOIN sellers USING (seller_id) SEMI JOIN products USING (product_id)
    GROUP BY order_id
)
SELECT order_id, item_rows,
    (SELECT count(*) FROM order_payments p WHERE p.order_id = built.order_id) AS payment_rows,
    (SELECT count(*) FROM order_reviews r WHERE r.order_id = built.order_id) AS review_rows,
    fact_rows, cents / 100 AS item_sales, (fact_cents - cents) / 100 AS overstated_sales
FROM built JOIN sold USING (order_id)
WHERE fact_rows > item_rows
