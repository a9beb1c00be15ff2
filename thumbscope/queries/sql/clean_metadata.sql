WITH readable AS (
    SELECT CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS doc
    FROM metadata_docs WHERE ends_with(file_name, '_metadata.json')
), blocks AS (
    SELECT doc, json_extract(doc, '$.appdetails') AS d, json_extract(doc, '$.query_summary') AS s
    FROM readable WHERE doc IS NOT NULL
)
SELECT TRY_CAST(doc ->> '$.app_id' AS BIGINT) AS app_id, d ->> '$.name' AS name,
       d ->> '$.type' AS type, TRY_CAST(d ->> '$.is_free' AS BOOLEAN) AS is_free,
       TRY_CAST(d ->> '$.required_age' AS BIGINT) AS required_age,
       TRY_CAST(d ->> '$.price_overview.final' AS DOUBLE) / 100 AS price_final_usd,
       TRY_CAST(d ->> '$.price_overview.initial' AS DOUBLE) / 100 AS price_initial_usd,
       TRY_CAST(d ->> '$.price_overview.discount_percent' AS BIGINT) AS discount_percent,
       coalesce(json_extract_string(d, '$.genres[*].description'), []) AS genres,
       TRY_CAST(d ->> '$.release_date.coming_soon' AS BOOLEAN) AS coming_soon,
       TRY_CAST(d ->> '$.metacritic.score' AS BIGINT) AS metacritic_score,
       TRY_CAST(d ->> '$.recommendations.total' AS BIGINT) AS recommendations_total,
       TRY_CAST(d ->> '$.platforms.windows' AS BOOLEAN) AS platform_windows,
       TRY_CAST(d ->> '$.platforms.mac' AS BOOLEAN) AS platform_mac,
       TRY_CAST(d ->> '$.platforms.linux' AS BOOLEAN) AS platform_linux,
       TRY_CAST(s ->> '$.total_positive' AS BIGINT) AS total_positive,
       TRY_CAST(s ->> '$.total_negative' AS BIGINT) AS total_negative,
       TRY_CAST(s ->> '$.total_reviews' AS BIGINT) AS total_reviews,
       TRY_CAST(s ->> '$.review_score' AS BIGINT) AS review_score,
       s ->> '$.review_score_desc' AS review_score_desc,
       try_strptime(
           d ->> '$.release_date.date', ['%b %d, %Y', '%d %b, %Y', '%B %d, %Y', '%Y-%m-%d']
       )::DATE AS release_date
FROM blocks
