WITH notations AS (
    SELECT name, value, CASE
        WHEN name <> 'geolocation' THEN lower(trim(value, ' '))
        WHEN regexp_full_match(trim(value, ' '), '[0-9]{1,5}(-[0-9]+)?')
            THEN lpad(split_part(trim(value, ' '), '-', 1), 5, '0')
    END AS plain, is_known
    FROM (
        SELECT name, known AS value, true AS is_known FROM referable_values
        UNION SELECT parent_table, link, false FROM source_references
    )
), meant AS (
    SELECT name, plain, value AS known_value FROM notations WHERE is_known
    QUALIFY value = plain OR count(*) OVER (PARTITION BY name, plain) = 1
), orphans AS (
    FROM source_references ANTI JOIN referable_values ON name = parent_table AND known = link
)
SELECT child_table, column_name, link AS written_value, known_value, count(*) AS row_count
FROM orphans
JOIN notations ON name = parent_table AND value = link AND NOT is_known
JOIN meant USING (name, plain)
GROUP BY ALL
