WITH RECURSIVE links AS (
    SELECT product_a, product_b, baskets / sum(baskets) OVER (PARTITION BY product_a) AS share
    FROM basket_pairs
), scores(iteration, product_id, n, neighbours, score) AS (
    SELECT 0, product_a, count(*) OVER (), count(*), 1 / count(*) OVER () FROM links
    GROUP BY product_a
    UNION ALL
    SELECT iteration + 1, product_b, n, count(*), 0.15 / n + 0.85 * sum(score * share)
    FROM scores JOIN links ON product_a = product_id
    WHERE iteration < 20 GROUP BY iteration, product_b, n
)
SELECT product_id, neighbours, score FROM scores WHERE iteration = 20
