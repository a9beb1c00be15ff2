WITH readable AS (
    SELECT *, CASE WHEN page_no = 0 THEN json_extract(page, '$.query_summary') END AS totals
    FROM {{parts/page_outlines}} WHERE page IS NOT NULL
)
SELECT page_id, coalesce(review_no, 0) AS review_no, app_id, next_cursor,
       record ->> '$.recommendationid' AS recommendationid, record ->> '$.language' AS language,
       record ->> '$.review' AS review, TRY_CAST(record ->> '$.voted_up' AS BOOLEAN) AS voted_up,
       TRY_CAST(totals ->> '$.total_positive' AS BIGINT) AS total_positive,
       TRY_CAST(totals ->> '$.total_negative' AS BIGINT) AS total_negative,
       TRY_CAST(totals ->> '$.total_reviews' AS BIGINT) AS total_reviews
FROM readable LEFT JOIN {{parts/page_reviews}} USING (page_id, app_id)
