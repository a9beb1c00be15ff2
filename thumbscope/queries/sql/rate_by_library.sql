SELECT lo_games, hi_games, count(*) AS n_reviews, avg(score) AS rate
FROM {{parts/measured_reviews}}
JOIN (VALUES (1, 10), (10, 50), (50, 200), (200, NULL)) buckets(lo_games, hi_games)
    ON num_games_owned >= lo_games AND (num_games_owned < hi_games OR hi_games IS NULL)
GROUP BY lo_games, hi_games
