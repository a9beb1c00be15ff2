-- The daily series of the game with the most reviews.
SELECT * FROM {{daily_rate}}
WHERE app_id = (SELECT app_id FROM reviews GROUP BY app_id ORDER BY count(*) DESC, app_id LIMIT 1)
