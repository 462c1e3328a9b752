WITH sold AS (
    SELECT year(order_purchase_timestamp)::INT AS year, product_category_name, product_id,
        count(*) AS items, sum(price_cents) AS cents
    FROM items_in_cents JOIN merged_orders USING (order_id) JOIN merged_products USING (product_id)
    WHERE order_purchase_timestamp IS NOT NULL GROUP BY ALL
)
SELECT year, product_category_name, (row_number() OVER w)::INT AS sales_rank, product_id, items,
    cents / 100 AS sales_amount
FROM sold
WINDOW w AS (PARTITION BY year, product_category_name ORDER BY cents DESC, product_id)
QUALIFY sales_rank <= 10
