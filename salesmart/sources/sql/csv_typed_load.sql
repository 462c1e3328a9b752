SELECT nullif(COLUMNS('.*_id'), '') AS '\0', shipping_limit_date, price, freight_value
FROM order_items
