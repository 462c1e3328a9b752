SELECT order_id, order_purchase_timestamp, customer_zip_code_prefix, list_name,
    is_element IS NULL AS is_empty, label, amount
FROM (SELECT *, unnest(['items', 'payments', 'reviews']) AS list_name FROM merged_orders)
LEFT JOIN merged_customers USING (customer_id)
LEFT JOIN (
    SELECT order_id, 'items' AS list_name, true AS is_element, product_id AS label, price AS amount
    FROM order_items
    UNION ALL SELECT order_id, 'payments', true, payment_type, payment_value FROM order_payments
    UNION ALL SELECT order_id, 'reviews', true, review_comment_message, review_score FROM order_reviews
) USING (order_id, list_name)
