SELECT order_id, min(COLUMNS(* EXCLUDE (order_id)))
FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id
