SELECT * FROM seller_changes ANTI JOIN sellers USING (seller_id)
