SELECT shop_orders.* FROM shop_orders JOIN customers USING (customer_id)
