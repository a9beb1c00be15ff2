WITH cuts(cut_minutes) AS (VALUES (60), (120), (180), (240), (300)), near AS (
    SELECT cut_minutes, app_id, if(playtime_at_review < cut_minutes, score, NULL) AS earlier,
           if(playtime_at_review >= cut_minutes, score, NULL) AS later
    FROM {{parts/measured_reviews}}
    JOIN cuts ON playtime_at_review >= cut_minutes - 60 AND playtime_at_review < cut_minutes + 60
), pooled AS (
    SELECT cut_minutes, avg(earlier) AS rate_before, avg(later) AS rate_after FROM near GROUP BY ALL
), per_game AS (
    SELECT cut_minutes, avg(later) - avg(earlier) AS gap
    FROM near GROUP BY cut_minutes, app_id HAVING least(count(earlier), count(later)) >= 30
)
SELECT cut_minutes, cut_minutes = 120 AS is_deadline, rate_before, rate_after,
       rate_after - rate_before AS pooled_gap, count(gap) AS n_games,
       count(*) FILTER (gap > 0) AS n_holding, median(gap) AS median_gap
FROM cuts LEFT JOIN pooled USING (cut_minutes) LEFT JOIN per_game USING (cut_minutes)
GROUP BY cut_minutes, rate_before, rate_after
