WITH r AS {{parts/measured_reviews}}, sided(finding, app_id, is_higher, x) AS (
    SELECT 'refund', app_id, playtime_at_review >= 120, score FROM r WHERE score IS NOT NULL
    UNION ALL
    SELECT 'after_review', app_id, voted_up, minutes_after FROM r WHERE minutes_after IS NOT NULL
    UNION ALL
    SELECT 'length', app_id, NOT voted_up, chars FROM r
    UNION ALL
    SELECT 'library', app_id, num_games_owned >= 200, score FROM r
    WHERE num_games_owned >= 200 OR num_games_owned BETWEEN 1 AND 49
), gaps AS (
    SELECT finding, unnest([10, 30, 100, 300]) AS min_per_side,
           least(count(*) FILTER (is_higher), count(*) FILTER (NOT is_higher)) AS smaller_side,
           avg(x) FILTER (is_higher) - avg(x) FILTER (NOT is_higher) AS of_means,
           median(x) FILTER (is_higher) - median(x) FILTER (NOT is_higher) AS of_medians,
           CASE finding WHEN 'refund' THEN of_means WHEN 'library' THEN -of_means
                WHEN 'length' THEN of_medians ELSE of_medians / 60 END AS gap
    FROM sided GROUP BY finding, app_id
)
SELECT finding, min_per_side, count(gap) AS n_games, count(*) FILTER (gap > 0) AS n_holding,
       count(*) FILTER (gap < 0) AS n_reversed, 100 * n_holding / nullif(n_games, 0) AS holding_pct,
       median(gap) AS median_gap
FROM (VALUES ('refund'), ('after_review'), ('length'), ('library')) AS findings(finding)
CROSS JOIN (VALUES (10), (30), (100), (300)) AS levels(min_per_side)
LEFT JOIN (FROM gaps WHERE smaller_side >= min_per_side) USING (finding, min_per_side)
GROUP BY finding, min_per_side
