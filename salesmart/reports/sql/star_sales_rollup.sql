WITH sold AS (
    SELECT *, year(order_purchase_timestamp)::INT AS year,
        quarter(order_purchase_timestamp)::INT AS quarter
    FROM items_in_cents
    JOIN merged_orders USING (order_id)
    LEFT JOIN merged_customers USING (customer_id)
    LEFT JOIN merged_products USING (product_id)
)
SELECT
    (4 - bit_count(grouping(year, quarter, customer_state, product_category_name)))::INT AS level,
    year, quarter, customer_state, product_category_name,
    count(*) AS items, count(DISTINCT order_id) AS orders,
    sum(price_cents) / 100 AS sales_amount, sum(freight_cents) / 100 AS freight_value
FROM sold
GROUP BY ROLLUP (year, quarter, customer_state, product_category_name)
HAVING count(*) > 0
