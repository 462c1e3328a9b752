WITH complete AS (
    SELECT f FROM csv_accepted
    WHERE table_name = 'products' AND list_count(f) = 9
        AND NOT list_has_any(f, ['NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None'])
)
SELECT o.f[4]::TIMESTAMP AS date_id, o.f[1] AS order_id, i.f[3] AS product_id,
    o.f[2] AS customer_id, i.f[4] AS seller_id, i.f[6]::DOUBLE AS sales_amount,
    i.f[7]::DOUBLE AS freight_value, pay.f[5]::DOUBLE AS total_amount
FROM (FROM csv_accepted WHERE table_name = 'shop_orders') o
JOIN (FROM csv_accepted WHERE table_name = 'order_items') i ON i.f[1] = o.f[1]
JOIN (FROM csv_accepted WHERE table_name = 'customers') c ON c.f[1] = o.f[2]
JOIN (FROM csv_accepted WHERE table_name = 'sellers') s ON s.f[1] = i.f[4]
JOIN complete p ON p.f[1] = i.f[3]
LEFT JOIN (FROM csv_accepted WHERE table_name = 'order_payments') pay ON pay.f[1] = o.f[1]
LEFT JOIN (FROM csv_accepted WHERE table_name = 'order_reviews') r ON r.f[2] = o.f[1]
