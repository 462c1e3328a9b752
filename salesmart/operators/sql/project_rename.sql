SELECT order_id, product_id, seller_id, price AS sales_amount, freight_value FROM order_items
