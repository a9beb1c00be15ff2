SELECT table_name, key_value, count(*) AS n_rows
FROM (
    SELECT 'staged_reviews' AS table_name, recommendationid AS key_value FROM staged_reviews
    UNION ALL SELECT 'staged_games', app_id::VARCHAR FROM staged_games
)
WHERE key_value IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
