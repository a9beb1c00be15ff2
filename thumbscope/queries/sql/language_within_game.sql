WITH r AS (SELECT * FROM {{parts/measured_reviews}} WHERE voted_up IS NOT NULL),
pooled AS (
    SELECT language,
           (sum(sum(score)) OVER () - sum(score)) / nullif(sum(count(*)) OVER () - count(*), 0)
               - avg(score) AS pooled_gap
    FROM r GROUP BY language
), per_game AS (
    SELECT language, count(*) AS n_own, sum(count(*)) OVER game - count(*) AS n_other,
           (sum(sum(score)) OVER game - sum(score)) / n_other - avg(score) AS gap
    FROM r GROUP BY app_id, language WINDOW game AS (PARTITION BY app_id)
    QUALIFY least(n_own, n_other) >= 30
)
SELECT language, pooled_gap, count(gap) AS n_games, count(*) FILTER (gap > 0) AS n_harsher,
       median(gap) AS median_gap
FROM pooled LEFT JOIN per_game USING (language) GROUP BY language, pooled_gap
