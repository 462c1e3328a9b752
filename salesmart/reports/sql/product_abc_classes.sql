WITH sold AS (
    SELECT product_id, sum(price_cents) AS cents
    FROM items_in_cents WHERE product_id IS NOT NULL GROUP BY product_id HAVING cents > 0
), ranked AS (
    SELECT *, row_number() OVER w AS sales_rank, sum(cents) OVER w AS so_far,
        sum(cents) OVER () AS total
    FROM sold WINDOW w AS (ORDER BY cents DESC, product_id)
)
SELECT product_id, cents / 100 AS sales_amount, sales_rank, so_far / total AS cumulative_share, CASE
    WHEN (so_far - cents) * 100 < total * 80 THEN 'A'
    WHEN (so_far - cents) * 100 < total * 95 THEN 'B'
    ELSE 'C'
END AS abc_class
FROM ranked
