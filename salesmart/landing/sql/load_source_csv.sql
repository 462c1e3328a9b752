WITH counted AS (
    SELECT table_name, count(*) FILTER (NOT (has_width AND has_types)) AS rejected
    FROM csv_verdicts GROUP BY table_name
), cells AS (
    SELECT table_name, column_name, f,
        if(kind IN ('int', 'double'), (try_cast(f[place] AS DOUBLE) + 0)::VARCHAR, f[place]) AS cell
    FROM declared_columns LEFT JOIN csv_accepted USING (table_name)
    WHERE table_name IN (SELECT table_name FROM csv_files)
)
SELECT table_name, column_name, count(f) AS loaded_rows, coalesce(rejected, 0) AS rejected_rows,
    count(f) - count(cell) AS null_values, count(DISTINCT cell) AS distinct_values
FROM cells LEFT JOIN counted USING (table_name)
GROUP BY table_name, column_name, rejected
