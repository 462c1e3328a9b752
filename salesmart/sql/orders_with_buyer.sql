SELECT order_id, customer_unique_id, order_purchase_timestamp
FROM merged_orders JOIN merged_customers USING (customer_id)
WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
