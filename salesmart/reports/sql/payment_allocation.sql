WITH dues AS (
    SELECT order_id, seller_id, sum(price_cents + freight_cents) AS due
    FROM items_in_cents WHERE seller_id IS NOT NULL GROUP BY ALL HAVING due > 0
), payments AS (
    SELECT order_id, sum(payment_cents) AS paid FROM payments_in_cents GROUP BY ALL HAVING paid > 0
), shares AS (
    SELECT *, paid * due // sum(due) OVER w AS whole, paid * due % sum(due) OVER w AS rest
    FROM dues JOIN payments USING (order_id) WINDOW w AS (PARTITION BY order_id)
)
SELECT order_id, seller_id, due::BIGINT AS due_cents, (
    whole + (row_number() OVER (w ORDER BY rest DESC, seller_id) <= paid - sum(whole) OVER w)::INT
)::BIGINT AS allocated_cents
FROM shares WINDOW w AS (PARTITION BY order_id)
