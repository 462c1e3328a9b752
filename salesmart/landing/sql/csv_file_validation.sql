SELECT file_name, table_name, count(line) AS records,
    count(*) FILTER (NOT has_width) AS wrong_field_count,
    count(*) FILTER (has_width AND NOT has_types) AS bad_values,
    wrong_field_count + bad_values = 0 AS is_clean
FROM csv_files LEFT JOIN csv_verdicts USING (file_name, table_name)
GROUP BY file_name, table_name
