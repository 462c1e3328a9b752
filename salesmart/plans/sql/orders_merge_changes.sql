WITH newest AS (
    SELECT * EXCLUDE (change_id, changed_at) FROM order_changes WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
), differing AS (
    SELECT * FROM shop_orders EXCEPT SELECT * FROM newest
)
SELECT *, CASE
    WHEN order_id IN (SELECT order_id FROM differing) THEN 'updated'
    WHEN order_id IN (SELECT order_id FROM shop_orders) THEN 'kept'
    ELSE 'inserted'
END AS merge_action
FROM newest
UNION ALL
SELECT *, 'kept' FROM shop_orders ANTI JOIN newest USING (order_id)
