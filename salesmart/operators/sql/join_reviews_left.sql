SELECT order_id, customer_id, order_purchase_timestamp, review_id
FROM shop_orders LEFT JOIN order_reviews USING (order_id)
