WITH compared AS (
    SELECT d AS run_date, order_rows,
        if(count(*) OVER w = 28, median(order_rows::DOUBLE) OVER w, NULL) AS usual_rows
    FROM purchase_calendar
    WINDOW w AS (ORDER BY d ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE
    WHEN order_rows = 0 THEN 'empty'
    WHEN usual_rows IS NULL THEN 'unknown'
    WHEN order_rows < usual_rows / 2 THEN 'low'
    WHEN order_rows > usual_rows * 2 THEN 'high'
    ELSE 'normal'
END AS verdict
FROM compared
