SELECT product_id, min(COLUMNS(* EXCLUDE (product_id)))
FROM products WHERE product_id IS NOT NULL GROUP BY product_id
