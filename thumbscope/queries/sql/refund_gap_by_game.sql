SELECT *, gap > 0 AS holds, row_number() OVER (ORDER BY round(gap, 6), app_id) AS gap_rank
FROM (
    SELECT app_id, count(score) FILTER (playtime_at_review < 120) AS n_under,
           count(score) FILTER (playtime_at_review >= 120) AS n_over,
           avg(score) FILTER (playtime_at_review < 120) AS rate_under,
           avg(score) FILTER (playtime_at_review >= 120) AS rate_over, rate_over - rate_under AS gap
    FROM {{parts/measured_reviews}} GROUP BY app_id HAVING least(n_under, n_over) >= 30
)
