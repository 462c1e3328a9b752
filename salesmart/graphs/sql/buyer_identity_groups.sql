WITH RECURSIVE filed AS (
    SELECT DISTINCT customer_id, customer_unique_id FROM customers WHERE customer_id IS NOT NULL
), stars AS (
    SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY customer_unique_id) AS b
    FROM filed WHERE customer_unique_id IS NOT NULL
), reached(customer_id, origin) AS (
    SELECT DISTINCT customer_id, customer_id FROM filed
    UNION
    SELECT b, origin
    FROM reached JOIN (SELECT a, b FROM stars UNION SELECT b, a FROM stars) ON a = customer_id
    WHERE origin < b
), grouped AS (
    SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY customer_id
), sizes AS (
    SELECT group_id, count(DISTINCT customer_id) AS accounts,
        count(DISTINCT customer_unique_id) AS buyer_ids
    FROM grouped JOIN filed USING (customer_id) GROUP BY group_id
)
SELECT customer_id, group_id, accounts, buyer_ids FROM grouped JOIN sizes USING (group_id)
