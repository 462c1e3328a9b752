SELECT DISTINCT * FROM sellers
UNION ALL
SELECT DISTINCT * EXCLUDE (change_id, changed_at)
FROM seller_changes c ANTI JOIN sellers s ON c.seller_id IS NOT DISTINCT FROM s.seller_id
