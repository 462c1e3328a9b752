SELECT order_items.* FROM order_items JOIN products USING (product_id)
