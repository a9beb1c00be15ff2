SELECT *, gap > 0 AS holds, row_number() OVER (ORDER BY round(gap, 6), app_id) AS gap_rank
FROM (
    SELECT app_id, count(minutes_after) FILTER (voted_up) AS n_pos,
           count(minutes_after) FILTER (NOT voted_up) AS n_neg,
           median(minutes_after) FILTER (voted_up) / 60 AS median_pos,
           median(minutes_after) FILTER (NOT voted_up) / 60 AS median_neg,
           median_pos - median_neg AS gap
    FROM {{parts/measured_reviews}} GROUP BY app_id HAVING least(n_pos, n_neg) >= 30
)
