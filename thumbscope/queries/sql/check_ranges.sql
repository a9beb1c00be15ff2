WITH bounds(table_name, column_name, high) AS (
    VALUES ('staged_reviews', 'weighted_vote_score', 1),
           ('staged_reviews', 'playtime_forever', NULL),
           ('staged_reviews', 'playtime_at_review', NULL), ('staged_reviews', 'votes_up', NULL),
           ('staged_reviews', 'votes_funny', NULL), ('staged_reviews', 'comment_count', NULL),
           ('staged_games', 'review_score', 9), ('staged_games', 'metacritic_score', 100),
           ('staged_games', 'total_positive', NULL), ('staged_games', 'total_negative', NULL),
           ('staged_games', 'total_reviews', NULL), ('staged_games', 'price_final_usd', NULL)
), cells AS (
    SELECT column_name, x::DOUBLE AS x FROM staged_reviews UNPIVOT (x FOR column_name IN (
        weighted_vote_score, playtime_forever, playtime_at_review, votes_up, votes_funny,
        comment_count))
    UNION ALL
    SELECT column_name, x::DOUBLE FROM staged_games UNPIVOT (x FOR column_name IN (
        price_final_usd, review_score, metacritic_score, total_positive, total_negative,
        total_reviews))
)
SELECT table_name, b.column_name, count(x) AS n_failed, min(x) AS example
FROM bounds b
LEFT JOIN cells c ON c.column_name = b.column_name AND NOT isnan(x) AND (x < 0 OR x > high)
GROUP BY ALL
