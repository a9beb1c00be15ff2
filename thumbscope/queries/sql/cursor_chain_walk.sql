WITH RECURSIVE answers AS (
    SELECT app_id, page_id, request_cursor, n_reviews, next_cursor
    FROM {{parts/page_outlines}} WHERE page IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY app_id, request_cursor ORDER BY page_id) = 1
), walk AS (
    SELECT *, [request_cursor] AS requested FROM answers WHERE request_cursor = '*'
    UNION ALL
    SELECT a.*, list_append(w.requested, a.request_cursor)
    FROM walk w JOIN answers a ON a.app_id = w.app_id AND a.request_cursor = w.next_cursor
    WHERE w.n_reviews >= 80 AND w.next_cursor != ''
      AND NOT list_contains(w.requested, w.next_cursor)
)
SELECT app_id, len(requested)::INTEGER AS step_no, page_id, n_reviews, next_cursor,
       CASE WHEN n_reviews = 0 THEN 'empty' WHEN n_reviews < 80 THEN 'short'
            WHEN coalesce(next_cursor, '') = '' THEN 'no_cursor'
            WHEN list_contains(requested, next_cursor) THEN 'loop'
            WHEN len(requested) = count(*) OVER (PARTITION BY app_id) THEN 'missing'
       END AS end_reason
FROM walk
