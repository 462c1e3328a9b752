WITH sold AS (
    SELECT product_category_name AS category, order_purchase_timestamp::DATE AS day,
        sum(price_cents) AS cents
    FROM items_in_cents JOIN merged_orders USING (order_id)
    LEFT JOIN merged_products USING (product_id)
    WHERE order_purchase_timestamp IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT category AS product_category_name,
        unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM sold))::DATE
            AS sales_date
    FROM (SELECT DISTINCT category FROM sold)
), filled AS (
    SELECT grid.*, coalesce(cents, 0) AS cents
    FROM grid
    LEFT JOIN sold ON category IS NOT DISTINCT FROM product_category_name AND day = sales_date
)
SELECT product_category_name, sales_date, cents / 100 AS sales_amount,
    avg(cents) OVER (w ROWS 6 PRECEDING) / 100 AS average_7_days,
    sum(cents) OVER (PARTITION BY product_category_name, last_day(sales_date) ORDER BY sales_date)
        / 100 AS month_to_date,
    lag(cents, 364) OVER w / 100 AS year_ago
FROM filled
WINDOW w AS (PARTITION BY product_category_name ORDER BY sales_date)
