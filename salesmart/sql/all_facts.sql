SELECT order_purchase_timestamp AS date_id, order_id, product_id, customer_id, seller_id,
    price AS sales_amount, freight_value, payment_value AS total_amount
FROM shop_orders
JOIN order_items USING (order_id)
JOIN customers USING (customer_id)
JOIN sellers USING (seller_id)
JOIN products USING (product_id)
LEFT JOIN order_payments USING (order_id)
LEFT JOIN order_reviews USING (order_id)
