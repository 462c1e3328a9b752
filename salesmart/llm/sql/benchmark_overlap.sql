WITH all_texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), split_texts AS MATERIALIZED (
    SELECT is_item, id, row_number() OVER () AS number,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS tokens
    FROM all_texts
), sought AS (
    SELECT id AS item_id, width,
           unnest([array_to_string(tokens[i : i + width - 1], ' ')
                   FOR i IN range(1, len(tokens) - width + 2)]) AS passage
    FROM (SELECT *, least(len(tokens), 10) AS width FROM split_texts WHERE is_item)
    WHERE width > 0
), placed_tokens AS (
    SELECT number, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS start
    FROM split_texts
    WHERE NOT is_item
), offered AS (
    SELECT number, start, width, array_to_string(ahead[:width], ' ') AS passage
    FROM (
        SELECT number, start,
               list(token) OVER (PARTITION BY number ORDER BY start
                                 ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
        FROM placed_tokens
    ), (SELECT DISTINCT width FROM sought)
), occurring AS (
    SELECT number,
           len(list_distinct(flatten(list(range(start, start + width))))) AS n_hit,
           list_sort(list_distinct(list(item_id::VARCHAR))) AS named
    FROM offered JOIN sought USING (width, passage)
    GROUP BY number
)
SELECT id AS doc_id, len(tokens) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(named), 0) AS n_items,
       sha256(coalesce(array_to_string(named, ','), '')) AS items_sha256,
       occurring.n_hit IS NOT NULL AS contaminated
FROM split_texts LEFT JOIN occurring USING (number)
WHERE NOT is_item
