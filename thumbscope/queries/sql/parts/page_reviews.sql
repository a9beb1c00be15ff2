-- The elements of the readable pages' review lists.
SELECT page_id, app_id, unnest(range(1, n_reviews + 1))::INTEGER AS review_no,
       unnest(json_extract(page, '$.reviews[*]')) AS record
FROM {{parts/page_outlines}}
WHERE n_reviews > 0
