WITH followed AS (
    SELECT order_id, customer_id, seller_id, product_id
    FROM shop_orders LEFT JOIN order_items USING (order_id)
    WHERE order_purchase_timestamp::DATE = DATE '2024-11-29'
)
SELECT DISTINCT key_name, key_value
FROM followed UNPIVOT (key_value FOR key_name IN (order_id, customer_id, seller_id, product_id))
