SELECT f[1] AS product_id, f[2] AS product_category_name, f[3]::INT AS product_name_lenght,
    f[4]::INT AS product_description_lenght, f[5]::INT AS product_photos_qty,
    f[6]::INT AS product_weight_g, f[7]::INT AS product_length_cm, f[8]::INT AS product_height_cm,
    f[9]::INT AS product_width_cm
FROM (SELECT fields AS f FROM csv_lines WHERE table_name = 'products' AND line > 1)
WHERE len(f) = 9
    AND NOT list_has_any(f, ['', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None'])
    AND list_bool_and([regexp_full_match(number, '[+-]?\d+(\.0*)?') FOR number IN f[3:9]])
