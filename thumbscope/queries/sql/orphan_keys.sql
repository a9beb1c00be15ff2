SELECT app_id, count(*) AS n_reviews
FROM staged_reviews ANTI JOIN staged_games USING (app_id)
WHERE app_id IS NOT NULL GROUP BY app_id
