SELECT * REPLACE (nullif(order_id, '') AS order_id, nullif(payment_type, '') AS payment_type)
FROM order_payments
