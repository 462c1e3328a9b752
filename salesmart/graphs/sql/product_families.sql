WITH RECURSIVE links AS (
    SELECT product_a, product_b FROM basket_pairs
    WHERE baskets >= 2 AND baskets * 20 >= baskets_a + baskets_b - baskets
), reached(product_id, origin) AS (
    SELECT DISTINCT product_id, product_id FROM basket_members
    UNION
    SELECT product_b, origin FROM reached JOIN links ON product_a = product_id
    WHERE origin < product_b
)
SELECT product_id, min(origin) AS family_id, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached GROUP BY product_id
