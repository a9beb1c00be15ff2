SELECT *, gap > 0 AS holds, row_number() OVER (ORDER BY round(gap, 6), app_id) AS gap_rank
FROM (
    SELECT app_id, count(*) FILTER (voted_up) AS n_pos, count(*) FILTER (NOT voted_up) AS n_neg,
           median(chars) FILTER (voted_up) AS median_pos,
           median(chars) FILTER (NOT voted_up) AS median_neg, median_neg - median_pos AS gap
    FROM {{parts/measured_reviews}} GROUP BY app_id HAVING least(n_pos, n_neg) >= 30
)
