WITH due AS (
    SELECT order_id, sum(price_cents + freight_cents)::BIGINT AS cents
    FROM items_in_cents GROUP BY order_id
), paid AS (
    SELECT order_id, sum(payment_cents)::BIGINT AS cents FROM payments_in_cents GROUP BY order_id
)
SELECT order_id, coalesce(due.cents, 0) AS due_cents, coalesce(paid.cents, 0) AS paid_cents,
    paid_cents - due_cents AS difference_cents,
    CASE
        WHEN due.cents IS NULL THEN 'no_items'
        WHEN paid.cents IS NULL THEN 'no_payment'
        WHEN difference_cents = 0 THEN 'balanced'
        WHEN difference_cents > 0 THEN 'overpaid'
        ELSE 'underpaid'
    END AS verdict
FROM due FULL JOIN paid USING (order_id)
WHERE order_id IS NOT NULL
