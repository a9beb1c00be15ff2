WITH p AS {{parts/page_outlines}}, latest AS (
    SELECT app_id, next_cursor AS last_cursor,
           n_reviews < 80 OR coalesce(next_cursor, '') = '' AS ends
    FROM p WHERE page IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY page_id DESC) = 1
)
SELECT app_id, count(page) AS n_pages, count(*) - count(page) AS n_failed,
       sum(n_reviews)::BIGINT AS reviews_written, min(landed_at) AS started_at,
       max(landed_at) AS updated_at, last_cursor, if(ends, 'done', 'in_progress') AS status
FROM p LEFT JOIN latest USING (app_id) GROUP BY app_id, last_cursor, ends
