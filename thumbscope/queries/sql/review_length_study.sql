WITH gaps AS {{length_gap_by_game}}
SELECT median(chars) FILTER (voted_up) AS median_pos,
       median(chars) FILTER (NOT voted_up) AS median_neg,
       median_neg / nullif(median_pos, 0) AS ratio,
       100 * avg((chars < 20)::INTEGER) FILTER (voted_up) AS short_pos,
       100 * avg((chars < 20)::INTEGER) FILTER (NOT voted_up) AS short_neg,
       100 * avg((chars > 200)::INTEGER) FILTER (voted_up) AS long_pos,
       100 * avg((chars > 200)::INTEGER) FILTER (NOT voted_up) AS long_neg,
       avg(score) FILTER (chars < 20) AS short_rate, avg(score) AS overall_rate,
       (SELECT t.effect_size FROM {{length_rank_test}} t) AS effect_size,
       (SELECT count(*) FROM gaps) AS n_games, (SELECT count(*) FROM gaps WHERE holds) AS n_holding,
       (SELECT median(gap) FROM gaps) AS median_gap
FROM {{parts/measured_reviews}}
