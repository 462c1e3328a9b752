WITH uses AS (
    SELECT review_score, unnest(list_distinct(list_concat(
        regexp_extract_all(lower(nfc_normalize(review_comment_title)), '\pL+'),
        regexp_extract_all(lower(nfc_normalize(review_comment_message)), '\pL+')
    ))) AS word
    FROM (SELECT DISTINCT * FROM order_reviews WHERE review_score BETWEEN 1 AND 5)
)
SELECT word, count(*) AS reviews, avg(review_score) AS mean_score,
    avg((review_score <= 2)::INT) AS low_share
FROM uses GROUP BY word HAVING count(*) >= 5
