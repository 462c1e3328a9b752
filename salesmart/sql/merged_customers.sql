SELECT customer_id, min(COLUMNS(* EXCLUDE (customer_id)))
FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id
