SELECT (SELECT count(*) FROM staged_reviews) AS review_rows, count(*) AS game_rows,
       count(DISTINCT app_id) AS n_games, n_games * 500 AS row_ceiling,
       game_rows = 0 OR NOT EXISTS (FROM staged_reviews) AS hard_failure,
       game_rows > 0 AND (SELECT count(*) FROM staged_reviews) > row_ceiling AS over_ceiling
FROM staged_games
