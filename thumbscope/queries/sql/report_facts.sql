SELECT count(*) AS n, count(DISTINCT app_id) AS games, count(DISTINCT language) AS langs,
       avg(score) AS overall, avg(score) FILTER (playtime_at_review < 120) AS sub2_rate,
       avg(score) FILTER (playtime_at_review >= 120) AS over2_rate,
       avg(score) FILTER (refunded) AS ref_rate,
       median(minutes_after) FILTER (voted_up) / 60 AS after_rec,
       median(minutes_after) FILTER (NOT voted_up) / 60 AS after_non,
       100 * avg((minutes_after < 60)::INTEGER) FILTER (NOT voted_up) AS stop_non,
       median(chars) FILTER (voted_up) AS len_pos, median(chars) FILTER (NOT voted_up) AS len_neg,
       avg(score) FILTER (num_games_owned BETWEEN 1 AND 9) AS vet_small,
       avg(score) FILTER (num_games_owned >= 200) AS vet_big
FROM {{parts/measured_reviews}}
