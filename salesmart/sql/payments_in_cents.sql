SELECT *, coalesce((payment_value::VARCHAR::DECIMAL(18, 2) * 100)::BIGINT, 0) AS payment_cents FROM order_payments
