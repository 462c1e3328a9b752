WITH RECURSIVE contents AS (
    SELECT DISTINCT order_id, product_category_name AS category
    FROM order_items JOIN merged_products USING (product_id)
    WHERE order_id IS NOT NULL AND product_category_name IS NOT NULL
), found(order_id, names, total) AS (
    SELECT order_id, []::VARCHAR[], count(*) OVER () FROM contents GROUP BY order_id
    UNION ALL
    SELECT order_id, list_append(names, category), total
    FROM found JOIN contents USING (order_id)
    WHERE len(names) = 0 OR category > names[-1]
    QUALIFY count(*) OVER (PARTITION BY names, category) >= greatest(5, total / 1000)
)
SELECT array_to_string(names, '|') AS categories, len(names)::INT AS set_size, count(*) AS baskets,
    count(*) / total AS support
FROM found WHERE len(names) > 0 GROUP BY names, total
