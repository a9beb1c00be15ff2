-- Every landed page; page is its body if that is one JSON object.
SELECT *, coalesce(json_array_length(page, '$.reviews'), 0)::INTEGER AS n_reviews,
       page ->> '$.cursor' AS next_cursor
FROM (
    SELECT * EXCLUDE (body),
           CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS page
    FROM review_pages
)
