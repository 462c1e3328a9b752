SELECT table_name, row_key,
    if(table_name = 'shop_orders', sum(row_count), max(row_count))::BIGINT AS row_count
FROM daily_slice_keys
WHERE strftime(day, '%Y-%m') = '2024-11'
GROUP BY table_name, row_key
