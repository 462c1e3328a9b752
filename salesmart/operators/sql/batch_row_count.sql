SELECT DATE '2024-11-29' AS run_date, count(*) AS order_rows
FROM shop_orders WHERE order_purchase_timestamp::DATE = DATE '2024-11-29'
