SELECT app_id, count(*) FILTER (NOT is_new) AS n_before, count(*) FILTER (is_new) AS n_appended,
       count(*) AS n_after, coalesce(sum(length(record ->> '$.review')), 0)::BIGINT AS review_chars
FROM (
    SELECT app_id, record, false AS is_new FROM {{parts/review_file_lines}} WHERE record IS NOT NULL
    UNION ALL SELECT app_id, record::VARCHAR, true FROM {{parts/page_reviews}}
)
GROUP BY app_id
