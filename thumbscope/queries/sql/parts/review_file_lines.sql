-- The non-blank lines of the review files; record is the line if it is one JSON object.
SELECT file_name, line_id, CAST(split_part(file_name, '_', 1) AS BIGINT) AS app_id,
       CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS record
FROM review_lines
WHERE regexp_full_match(file_name, '[0-9]+_reviews\.jsonl') AND regexp_matches(line, '\S')
