WITH live AS (
    SELECT order_purchase_timestamp::DATE AS bought, order_delivered_carrier_date::DATE AS shipped,
        order_delivered_customer_date::DATE AS delivered,
        order_estimated_delivery_date::DATE AS promised
    FROM merged_orders
    WHERE order_purchase_timestamp IS NOT NULL
        AND coalesce(lower(trim(order_status, ' ')), '') NOT IN ('canceled', 'unavailable')
), days AS (
    SELECT unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY))::DATE AS day FROM live
)
SELECT day AS backlog_date, count(bought) AS open_orders,
    count(bought) FILTER (shipped IS NULL OR shipped > day) AS awaiting_carrier,
    count(bought) FILTER (shipped <= day) AS in_transit,
    count(bought) FILTER (promised < day) AS overdue
FROM days LEFT JOIN live ON bought <= day AND coalesce(delivered, DATE 'infinity') > day
GROUP BY day
