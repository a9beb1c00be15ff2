-- The earliest delivery of each review.
SELECT * FROM staged_reviews
WHERE recommendationid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY recommendationid ORDER BY delivery_id) = 1
