WITH paid AS (
    SELECT order_id, sum((payment_value::VARCHAR::DECIMAL(18, 2) * 100)::BIGINT) / 100 AS total_amount
    FROM order_payments GROUP BY order_id
)
SELECT strftime(order_purchase_timestamp, '%Y%m%d') AS date_id, order_id, order_item_id, product_id,
    customer_id, seller_id, price AS sales_amount, freight_value, total_amount
FROM order_items JOIN merged_orders USING (order_id) LEFT JOIN paid USING (order_id)
WHERE customer_id IN (SELECT customer_id FROM customers)
    AND seller_id IN (SELECT seller_id FROM sellers)
    AND product_id IN (SELECT product_id FROM products)
