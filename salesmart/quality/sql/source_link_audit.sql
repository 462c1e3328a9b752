SELECT child_table, parent_table, count(*) AS child_rows, count(*) - count(link) AS null_rows,
    count(link) - count(known) AS orphan_rows,
    count(DISTINCT link) - count(DISTINCT known) AS orphan_values,
    (SELECT count(p.known) FROM referable_values p WHERE p.name = parent_table)
        - count(DISTINCT known) AS unused_parent_values
FROM source_references LEFT JOIN referable_values ON name = parent_table AND known = link
GROUP BY child_table, parent_table
