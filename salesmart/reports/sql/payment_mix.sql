WITH totals AS (
    SELECT strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month,
        coalesce(nullif(lower(trim(payment_type, ' ')), ''), 'unknown') AS payment_type,
        count(*) AS payments, count(DISTINCT order_id) AS orders, sum(payment_cents) AS cents,
        avg(payment_installments) FILTER (payment_installments BETWEEN 1 AND 24)
            AS mean_installments
    FROM payments_in_cents JOIN merged_orders USING (order_id)
    WHERE order_purchase_timestamp IS NOT NULL GROUP BY ALL
)
SELECT purchase_month, payment_type, payments, orders, cents / 100 AS paid_amount,
    cents / nullif(sum(cents) OVER (PARTITION BY purchase_month), 0) AS share_of_month,
    mean_installments
FROM totals
