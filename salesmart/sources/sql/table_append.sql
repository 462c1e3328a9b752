SELECT * FROM sellers UNION ALL SELECT * EXCLUDE (change_id, changed_at) FROM seller_changes
