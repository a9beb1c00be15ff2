WITH readable AS (
    SELECT *, row_number() OVER (PARTITION BY app_id, run_id, request_cursor ORDER BY page_no) > 1
                  AS is_repeat
    FROM {{parts/page_outlines}} WHERE page IS NOT NULL
), counted AS (
    SELECT *, sum(n_reviews) OVER walk AS so_far, lead(is_repeat) OVER walk AS next_repeats
    FROM readable WINDOW walk AS (PARTITION BY app_id, run_id ORDER BY page_no)
), judged AS (
    SELECT *, CASE WHEN so_far >= 500 THEN 'cap' WHEN n_reviews = 0 THEN 'empty'
                   WHEN n_reviews < 80 THEN 'short'
                   WHEN coalesce(next_cursor, '') = '' THEN 'no_cursor'
                   WHEN next_repeats THEN 'repeated' END AS stop_reason
    FROM counted
)
SELECT page_id, app_id, run_id, least(n_reviews, 500 - (so_far - n_reviews))::INTEGER AS n_taken,
       stop_reason
FROM judged
QUALIFY count(stop_reason) OVER (
    PARTITION BY app_id, run_id ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
) = 0
