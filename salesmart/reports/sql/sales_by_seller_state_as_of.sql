WITH moves AS (
    SELECT * FROM seller_changes
    QUALIFY row_number() OVER (PARTITION BY seller_id, changed_at ORDER BY change_id DESC) = 1
), sold AS (
    SELECT * FROM items_in_cents JOIN merged_orders USING (order_id)
    LEFT JOIN merged_sellers USING (seller_id)
    WHERE order_purchase_timestamp IS NOT NULL
)
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month,
    if(change_id IS NULL, sold.seller_state, moves.seller_state) AS seller_state,
    count(*) AS items, count(change_id) AS changed_items, sum(price_cents) / 100 AS sales_amount
FROM sold
ASOF LEFT JOIN moves ON sold.seller_id = moves.seller_id AND order_purchase_timestamp >= changed_at
GROUP BY ALL
