WITH steps AS (
    SELECT DISTINCT order_id, change_id, changed_at,
        coalesce(nullif(lower(trim(order_status, ' ')), ''), 'unknown') AS status
    FROM order_changes WHERE order_id IS NOT NULL
), moves AS (
    SELECT lag(status) OVER w AS from_status, status AS to_status,
        (epoch_us(changed_at) - epoch_us(lag(changed_at) OVER w)) / 3600e6 AS hours
    FROM steps WINDOW w AS (PARTITION BY order_id ORDER BY changed_at, change_id)
)
SELECT from_status, to_status, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share,
    avg(hours) AS mean_hours, max(hours) AS max_hours
FROM moves WHERE from_status IS NOT NULL
GROUP BY from_status, to_status
