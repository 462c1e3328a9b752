WITH plans AS (
    SELECT date_trunc('month', order_purchase_timestamp) AS month, payment_cents,
        if(payment_installments BETWEEN 1 AND 24, payment_installments, 1) AS n
    FROM payments_in_cents JOIN merged_orders USING (order_id)
    WHERE order_purchase_timestamp IS NOT NULL AND payment_cents > 0
)
SELECT strftime(month, '%Y-%m') AS purchase_month,
    strftime(month + to_months(step::INT), '%Y-%m') AS due_month, count(*) AS installments,
    sum(payment_cents // n + if(step = 0, payment_cents % n, 0))::BIGINT AS due_cents
FROM (SELECT *, unnest(range(n)) AS step FROM plans)
GROUP BY ALL
