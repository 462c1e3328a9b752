WITH newest AS (
    SELECT * EXCLUDE (change_id, changed_at), changed_at AS last_changed_at
    FROM seller_changes WHERE seller_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT * FROM newest
UNION ALL
SELECT DISTINCT *, NULL FROM sellers ANTI JOIN newest USING (seller_id)
