-- Every day from the first purchase through the last, with its number of order rows.
WITH busy AS (
    SELECT order_purchase_timestamp::DATE AS d, count(*) AS n FROM shop_orders GROUP BY ALL
), days AS (
    SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS d FROM busy
)
SELECT d, coalesce(n, 0) AS order_rows FROM days LEFT JOIN busy USING (d)
