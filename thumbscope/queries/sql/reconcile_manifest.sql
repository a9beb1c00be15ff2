WITH files AS (
    SELECT DISTINCT CAST(split_part(file_name, '_', 1) AS BIGINT) AS app_id
    FROM review_lines WHERE regexp_full_match(file_name, '[0-9]+_reviews\.jsonl')
)
SELECT app_id, status, reviews_written, count(record) AS n_records,
       count(DISTINCT record ->> '$.recommendationid') AS n_distinct,
       count(line_id) - count(record) AS n_corrupt,
       CASE sign(n_records - reviews_written) WHEN -1 THEN 'lost' WHEN 0 THEN 'match'
            WHEN 1 THEN 'surplus' ELSE 'untracked' END AS verdict
FROM fetch_manifest FULL JOIN files USING (app_id)
LEFT JOIN {{parts/review_file_lines}} USING (app_id)
GROUP BY app_id, status, reviews_written
