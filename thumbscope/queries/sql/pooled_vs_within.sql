WITH r AS {{parts/measured_reviews}}, flagged(contrast, flag, app_id, score) AS (
    SELECT 'early_access', written_during_early_access, app_id, score FROM r
    UNION ALL SELECT 'under_two_hours', playtime_at_review < 120, app_id, score FROM r
    UNION ALL SELECT 'refunded', refunded, app_id, score FROM r
    UNION ALL SELECT 'free_copy', received_for_free, app_id, score FROM r
), pooled AS (
    SELECT contrast, avg(score) FILTER (flag) AS rate_true,
           avg(score) FILTER (NOT flag) AS rate_false
    FROM flagged GROUP BY contrast
), per_game AS (
    SELECT contrast, least(count(*) FILTER (flag), count(*) FILTER (NOT flag)) >= 30 AS comparable,
           CASE WHEN least(count(score) FILTER (flag), count(score) FILTER (NOT flag)) >= 30
                THEN avg(score) FILTER (NOT flag) - avg(score) FILTER (flag) END AS gap
    FROM flagged GROUP BY contrast, app_id
)
SELECT contrast, rate_true, rate_false, rate_false - rate_true AS pooled_gap,
       count(*) FILTER (comparable) AS comparable_games, count(gap) AS n_games,
       count(*) FILTER (gap > 0) AS n_holding, count(*) FILTER (gap < 0) AS n_reversed,
       median(gap) AS median_gap
FROM (VALUES ('early_access'), ('under_two_hours'), ('refunded'), ('free_copy')) names(contrast)
LEFT JOIN pooled USING (contrast) LEFT JOIN per_game USING (contrast)
GROUP BY contrast, rate_true, rate_false
