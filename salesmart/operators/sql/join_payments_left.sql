SELECT order_id, customer_id, order_purchase_timestamp, payment_value
FROM shop_orders LEFT JOIN order_payments USING (order_id)
