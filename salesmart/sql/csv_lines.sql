-- Each file's header, as line 1, and its records, split into fields.
WITH split AS (
    SELECT file_name, table_name, regexp_extract_all(content, '(?:[^"\n]|"[^"]*")+') AS records
    FROM csv_files
), numbered AS (
    SELECT file_name, table_name, generate_subscripts(records, 1) AS line, unnest(records) AS record
    FROM split
)
SELECT file_name, table_name, line, [
    if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
    FOR field IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
] AS fields
FROM numbered
