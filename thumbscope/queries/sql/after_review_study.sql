WITH gaps AS {{after_review_gap_by_game}}
SELECT median(minutes_after) FILTER (voted_up) / 60 AS median_pos,
       median(minutes_after) FILTER (NOT voted_up) / 60 AS median_neg,
       100 * avg((minutes_after < 60)::INTEGER) FILTER (voted_up) AS stopped_pos,
       100 * avg((minutes_after < 60)::INTEGER) FILTER (NOT voted_up) AS stopped_neg,
       100 * avg((minutes_after > 600)::INTEGER) FILTER (voted_up) AS stayed_pos,
       100 * avg((minutes_after > 600)::INTEGER) FILTER (NOT voted_up) AS stayed_neg,
       (SELECT count(*) FROM gaps) AS n_games, (SELECT count(*) FROM gaps WHERE holds) AS n_holding,
       (SELECT count(*) FROM gaps WHERE gap < 0) AS n_reversed,
       (SELECT median(gap) FROM gaps) AS median_gap
FROM {{parts/measured_reviews}}
