SELECT seller_id, min(COLUMNS(* EXCLUDE (seller_id)))
FROM sellers WHERE seller_id IS NOT NULL GROUP BY seller_id
