SELECT order_items.* FROM order_items JOIN sellers USING (seller_id)
