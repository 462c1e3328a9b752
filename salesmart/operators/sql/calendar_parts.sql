SELECT order_id, t AS order_purchase_timestamp, strftime(t, '%Y%m%d') AS date_id,
    day(t)::INT AS day, month(t)::INT AS month, year(t)::INT AS year, quarter(t)::INT AS quarter,
    weekofyear(t)::INT AS week_number, if(isodow(t) >= 6, 1, 0) AS is_weekend
FROM (SELECT order_id, order_purchase_timestamp AS t FROM shop_orders)
