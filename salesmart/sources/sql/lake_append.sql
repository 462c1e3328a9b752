SELECT * FROM shop_orders UNION ALL SELECT * EXCLUDE (change_id, changed_at) FROM order_changes
