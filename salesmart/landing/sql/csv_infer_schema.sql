WITH cells AS (
    SELECT l.table_name, l.line, generate_subscripts(l.fields, 1)::INT AS column_position,
        unnest(header.fields) AS column_name, unnest(l.fields) AS cell
    FROM csv_lines l JOIN csv_lines header ON header.file_name = l.file_name AND header.line = 1
    WHERE len(l.fields) = len(header.fields)
), judged AS (
    SELECT *, cell IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None') AS is_missing,
        if(line > 1 AND NOT is_missing, cell, NULL) AS present
    FROM cells
)
SELECT table_name, column_position, column_name, CASE
    WHEN count(present) = 0 THEN 'double'
    WHEN bool_and(regexp_full_match(present, '[+-]?\d+')) THEN 'integer'
    WHEN bool_and(regexp_full_match(present, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
    ELSE 'string'
END AS inferred_type, count(*) FILTER (line > 1 AND is_missing) AS missing_values
FROM judged
GROUP BY table_name, column_position, column_name
