WITH bodies AS (
    SELECT response_id, app_id,
           CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS doc
    FROM detail_responses
), entries AS (
    SELECT *, json_extract(doc, '$."' || app_id || '"') AS entry FROM bodies
), judged AS (
    SELECT *, CASE
        WHEN doc IS NULL THEN 'unreadable'
        WHEN json_type(entry) IS DISTINCT FROM 'OBJECT' THEN 'id_absent'
        WHEN json_extract(entry, '$.success')::VARCHAR IS DISTINCT FROM 'true' THEN 'unsuccessful'
        WHEN json_type(entry, '$.data') IS DISTINCT FROM 'OBJECT' THEN 'no_data'
        ELSE 'ok' END AS outcome,
        CASE WHEN outcome = 'ok' THEN json_extract(entry, '$.data') END AS listing,
        TRY_CAST(listing ->> '$.price_overview.final' AS DOUBLE) AS price
    FROM entries
)
SELECT response_id, app_id, outcome, listing ->> '$.name' AS name, listing ->> '$.type' AS type,
       TRY_CAST(listing ->> '$.is_free' AS BOOLEAN) AS is_free,
       CASE WHEN price = floor(price) THEN TRY_CAST(price AS BIGINT) END AS price_final_cents
FROM judged
