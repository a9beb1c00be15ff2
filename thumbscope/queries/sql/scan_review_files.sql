SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no, app_id,
       record IS NULL AS is_corrupt, record ->> '$.recommendationid' AS recommendationid,
       record ->> '$.review' AS review, record ->> '$.author.steamid' AS steamid
FROM {{parts/review_file_lines}}
