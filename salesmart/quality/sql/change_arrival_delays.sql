WITH entries AS (
    SELECT changed_at::DATE AS day, max(changed_at::DATE) OVER (ORDER BY change_id) AS newest
    FROM (SELECT DISTINCT change_id, changed_at FROM order_changes)
), delays AS (
    SELECT (newest - day)::INT AS days_late, count(*) AS changes FROM entries GROUP BY ALL
)
SELECT *, sum(changes) OVER (ORDER BY days_late) / sum(changes) OVER () AS covered_share
FROM delays
