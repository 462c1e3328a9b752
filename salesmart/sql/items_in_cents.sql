SELECT *,
    coalesce((price::VARCHAR::DECIMAL(18, 2) * 100)::BIGINT, 0) AS price_cents,
    coalesce((freight_value::VARCHAR::DECIMAL(18, 2) * 100)::BIGINT, 0) AS freight_cents
FROM order_items
