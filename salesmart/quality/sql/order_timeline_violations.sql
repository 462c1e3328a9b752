WITH o(order_id, customer_id, status, bought, approved, shipped, delivered, promised) AS (
    SELECT * FROM shop_orders
), broken(order_id, rule_name) AS (
    SELECT order_id, 'no_purchase_time' FROM o WHERE bought IS NULL
    UNION ALL SELECT order_id, 'approved_too_early' FROM o WHERE approved < bought
    UNION ALL SELECT order_id, 'shipped_too_early' FROM o
        WHERE shipped < bought OR shipped < approved
    UNION ALL SELECT order_id, 'delivered_too_early' FROM o
        WHERE delivered < bought OR delivered < approved OR delivered < shipped
    UNION ALL SELECT order_id, 'promise_too_early' FROM o WHERE promised::DATE < bought::DATE
    UNION ALL SELECT order_id, 'delivered_without_time' FROM o
        WHERE lower(trim(status, ' ')) = 'delivered' AND delivered IS NULL
)
SELECT order_id, rule_name, count(*) AS row_count FROM broken GROUP BY ALL
