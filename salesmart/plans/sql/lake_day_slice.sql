SELECT table_name, row_key, row_count FROM daily_slice_keys WHERE day = DATE '2024-11-29'
