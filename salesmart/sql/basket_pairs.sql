-- Every two products that share a basket, in both orders.
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS held FROM basket_members)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
    a.held AS baskets_a, b.held AS baskets_b
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY ALL
