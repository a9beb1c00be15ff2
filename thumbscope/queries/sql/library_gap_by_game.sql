SELECT *, gap > 0 AS holds, row_number() OVER (ORDER BY round(gap, 6), app_id) AS gap_rank
FROM (
    SELECT app_id, count(*) FILTER (num_games_owned BETWEEN 1 AND 49) AS n_small,
           count(*) FILTER (num_games_owned >= 200) AS n_big,
           avg(score) FILTER (num_games_owned BETWEEN 1 AND 49) AS rate_small,
           avg(score) FILTER (num_games_owned >= 200) AS rate_big, rate_small - rate_big AS gap
    FROM {{parts/measured_reviews}}
    GROUP BY app_id HAVING least(n_small, n_big) >= 30 AND gap IS NOT NULL
)
