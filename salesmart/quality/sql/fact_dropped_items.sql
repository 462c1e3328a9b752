WITH served AS (
    SELECT order_id FROM shop_orders JOIN customers USING (customer_id)
), complete AS (
    SELECT product_id FROM products WHERE COLUMNS(*) IS NOT NULL
), judged AS (
    SELECT *, CASE
        WHEN NOT EXISTS (FROM shop_orders o WHERE o.order_id = i.order_id) THEN 'no_order'
        WHEN NOT EXISTS (FROM served o WHERE o.order_id = i.order_id) THEN 'no_customer'
        WHEN NOT EXISTS (FROM sellers s WHERE s.seller_id = i.seller_id) THEN 'no_seller'
        WHEN NOT EXISTS (FROM products p WHERE p.product_id = i.product_id) THEN 'no_product'
        WHEN NOT EXISTS (FROM complete p WHERE p.product_id = i.product_id)
            THEN 'incomplete_product'
    END AS reason
    FROM order_items i
)
SELECT * FROM judged WHERE reason IS NOT NULL
