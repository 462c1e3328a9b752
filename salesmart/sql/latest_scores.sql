SELECT order_id, review_score AS last_score
FROM order_reviews
WHERE review_score BETWEEN 1 AND 5
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST, review_score
) = 1
