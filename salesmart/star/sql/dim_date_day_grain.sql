SELECT strftime(d, '%Y%m%d') AS date_id, d AS full_date, day(d)::INT AS day, month(d)::INT AS month,
    year(d)::INT AS year, quarter(d)::INT AS quarter, weekofyear(d)::INT AS week_number,
    if(isodow(d) >= 6, 1, 0) AS is_weekend, order_rows > 0 AS has_orders
FROM purchase_calendar
