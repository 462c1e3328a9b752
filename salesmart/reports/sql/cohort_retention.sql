WITH active AS (
    SELECT DISTINCT customer_unique_id, date_trunc('month', order_purchase_timestamp) AS month,
        min(month) OVER (PARTITION BY customer_unique_id) AS cohort
    FROM orders_with_buyer
), grid AS (
    SELECT cohort, count(DISTINCT customer_unique_id) AS cohort_size,
        unnest(generate_series(cohort, (SELECT max(month) FROM active), INTERVAL 1 MONTH)) AS month
    FROM active GROUP BY cohort
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
    date_diff('month', cohort, month)::INT AS months_later, cohort_size,
    count(customer_unique_id) AS active_buyers, active_buyers / cohort_size AS retention
FROM grid LEFT JOIN active USING (cohort, month)
GROUP BY cohort, month, cohort_size
