-- The number of rows of each table and key value in the slice of all days before 2024-11-29.
SELECT table_name, row_key,
    if(table_name = 'shop_orders', sum(row_count), max(row_count))::BIGINT AS row_count
FROM daily_slice_keys
WHERE day < DATE '2024-11-29'
GROUP BY table_name, row_key
