WITH review_cells AS (
    SELECT app_id, recommendationid, language, review, voted_up, timestamp_created,
           if(isnan(weighted_vote_score), NULL, weighted_vote_score) AS weighted_vote_score,
           steamid,
           num_games_owned, playtime_forever, playtime_at_review
    FROM staged_reviews
), game_cells AS (
    SELECT app_id, name, total_positive, total_negative, total_reviews FROM staged_games
), counted AS (
    SELECT 'staged_reviews' AS table_name, *
    FROM (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM review_cells)
    UNPIVOT (n_null FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'staged_games', *
    FROM (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM game_cells)
    UNPIVOT (n_null FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, true AS present, n_null,
       column_name IN ('app_id', 'recommendationid', 'language') AS must_be_filled,
       must_be_filled AND n_null > 0 AS failed
FROM counted
