SELECT app_id, count(*) FILTER (NOT voted_up) AS n_neg, count(*) FILTER (voted_up) AS n_pos,
       sum(mid_rank) FILTER (NOT voted_up) - n_neg * (n_neg + 1) / 2 AS u,
       u / (n_neg * n_pos) AS effect_size, effect_size > 0.5 AS holds
FROM (
    SELECT app_id, voted_up, (rank() OVER by_length + count(*) OVER by_length) / 2 AS mid_rank
    FROM {{parts/measured_reviews}} WHERE voted_up IS NOT NULL
    WINDOW by_length AS (PARTITION BY app_id ORDER BY chars)
)
GROUP BY app_id HAVING least(n_neg, n_pos) >= 30
