SELECT order_items.*, customer_id, order_purchase_timestamp
FROM order_items JOIN shop_orders USING (order_id)
