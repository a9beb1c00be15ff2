WITH cells(table_name, column_name, x) AS (
    SELECT 'staged_reviews', * FROM (
        UNPIVOT (
            SELECT COLUMNS(['weighted_vote_score', 'playtime_forever', 'playtime_at_review',
                            'votes_up', 'votes_funny', 'comment_count'])::DOUBLE
            FROM staged_reviews
        ) ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'staged_games', * FROM (
        UNPIVOT (
            SELECT COLUMNS(['review_score', 'metacritic_score', 'total_positive', 'total_negative',
                            'total_reviews', 'price_final_usd'])::DOUBLE
            FROM staged_games
        ) ON COLUMNS(*)
    )
), faults(rule_name, table_name, column_name, key_value, bad_value) AS (
    SELECT 'range', table_name, column_name, NULL::VARCHAR, x FROM cells
    WHERE NOT isnan(x) AND (x < 0 OR x > CASE column_name
        WHEN 'weighted_vote_score' THEN 1 WHEN 'review_score' THEN 9 WHEN 'metacritic_score' THEN 100
    END)
    UNION ALL
    SELECT 'not_null', 'staged_reviews', 'app_id', NULL, NULL FROM staged_reviews WHERE app_id IS NULL
    UNION ALL
    SELECT 'not_null', 'staged_reviews', 'recommendationid', NULL, NULL FROM staged_reviews
    WHERE recommendationid IS NULL
    UNION ALL
    SELECT 'not_null', 'staged_reviews', 'language', NULL, NULL FROM staged_reviews
    WHERE language IS NULL
    UNION ALL
    SELECT 'not_null', 'staged_games', 'app_id', NULL, NULL FROM staged_games WHERE app_id IS NULL
    UNION ALL
    SELECT 'unique', 'staged_reviews', 'recommendationid', recommendationid, NULL FROM staged_reviews
    QUALIFY count(recommendationid) OVER (PARTITION BY recommendationid) > 1
    UNION ALL
    SELECT 'unique', 'staged_games', 'app_id', app_id::VARCHAR, NULL FROM staged_games
    QUALIFY count(app_id) OVER (PARTITION BY app_id) > 1
    UNION ALL
    SELECT 'orphans', 'staged_reviews', 'app_id', app_id::VARCHAR, NULL
    FROM staged_reviews ANTI JOIN staged_games USING (app_id) WHERE app_id IS NOT NULL
    UNION ALL
    SELECT 'totals', 'staged_games', 'total_reviews', app_id::VARCHAR, NULL FROM staged_games
    WHERE coalesce(total_positive, 0)::HUGEINT + coalesce(total_negative, 0) > coalesce(total_reviews, 0)
    UNION ALL
    SELECT 'future', 'staged_reviews', 'timestamp_created', NULL, NULL FROM staged_reviews
    WHERE timestamp_created > TIMESTAMPTZ '2026-01-01 00:00:00+00'
    UNION ALL
    SELECT 'empty', 'staged_reviews', NULL, NULL, NULL FROM {{check_row_counts}} WHERE review_rows = 0
    UNION ALL
    SELECT 'empty', 'staged_games', NULL, NULL, NULL FROM {{check_row_counts}} WHERE game_rows = 0
    UNION ALL
    SELECT 'ceiling', 'staged_reviews', NULL, NULL, NULL FROM {{check_row_counts}} WHERE over_ceiling
)
SELECT *, if(rule_name IN ('range', 'ceiling', 'totals', 'future'), 'soft', 'hard') AS severity,
       count(*) AS n_failed
FROM faults GROUP BY ALL
