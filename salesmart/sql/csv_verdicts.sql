-- Each record with nulls for its null marks, and whether its width and its values fit its table.
WITH records AS (
    SELECT file_name, table_name, line, [nullif(nullif(f, ''), '\N') FOR f IN fields] AS f
    FROM csv_lines WHERE line > 1
)
SELECT file_name, table_name, line, f, len(f) = count(*) AS has_width, bool_and(CASE
    WHEN f[place] IS NULL OR kind = 'text' THEN true
    WHEN kind = 'int' THEN regexp_full_match(f[place], '[+-]?\d+(\.0*)?')
        AND try_cast(f[place] AS INT) IS NOT NULL
    WHEN kind = 'double' THEN regexp_full_match(f[place], '[+-]?(\d+\.?\d*|\.\d+)')
    ELSE try_strptime(f[place], '%Y-%m-%d %H:%M:%S')::VARCHAR IS NOT DISTINCT FROM f[place]
END) AS has_types
FROM records JOIN declared_columns USING (table_name)
GROUP BY file_name, table_name, line, f
