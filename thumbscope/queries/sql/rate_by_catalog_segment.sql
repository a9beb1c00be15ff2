WITH entries AS (
    SELECT * FROM game_catalog QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY entry_no) = 1
), segments(app_id, dimension, segment) AS (
    SELECT app_id, 'genre', genre FROM entries
    UNION SELECT app_id, 'price_tier', price_tier FROM entries
    UNION SELECT app_id, 'tag', unnest(tags) FROM entries
), per_game AS (
    SELECT app_id, count(score) AS n, sum(score) AS points
    FROM {{parts/measured_reviews}} GROUP BY app_id HAVING n > 0
)
SELECT dimension, segment, count(*) AS n_games, sum(n)::BIGINT AS n_reviews,
       sum(points) / sum(n) AS pooled_rate, median(points / n) AS median_game_rate
FROM segments JOIN per_game USING (app_id) WHERE segment IS NOT NULL GROUP BY dimension, segment
