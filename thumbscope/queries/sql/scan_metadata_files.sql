SELECT file_name, doc IS NOT NULL AS is_readable, TRY_CAST(doc ->> '$.app_id' AS BIGINT) AS app_id,
       doc ->> '$.appdetails.name' AS name,
       is_readable AND app_id IS DISTINCT FROM TRY_CAST(split_part(file_name, '_', 1) AS BIGINT)
           AS is_misfiled
FROM (
    SELECT file_name,
           CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END doc
    FROM metadata_docs WHERE ends_with(file_name, '_metadata.json')
)
