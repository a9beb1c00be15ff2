WITH copies AS (
    SELECT recommendationid, app_id, voted_up,
           row_number() OVER (PARTITION BY recommendationid ORDER BY delivery_id) AS copy_no,
           struct_pack(*COLUMNS(* EXCLUDE (delivery_id, landed_at))) AS content
    FROM staged_reviews WHERE recommendationid IS NOT NULL
)
SELECT c.app_id, count(*) AS n_rows, count(*) FILTER (c.copy_no = 1) AS n_kept,
       count(*) FILTER (c.copy_no > 1) AS n_dropped,
       count(*) FILTER (c.content IS DISTINCT FROM kept.content) AS n_changed,
       count(*) FILTER (c.voted_up != kept.voted_up) AS n_flipped
FROM copies c JOIN copies kept ON kept.recommendationid = c.recommendationid AND kept.copy_no = 1
WHERE c.app_id IS NOT NULL
GROUP BY c.app_id
