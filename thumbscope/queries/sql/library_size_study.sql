WITH gaps AS {{library_gap_by_game}}
SELECT count(*) AS n_reviews, count(*) FILTER (num_games_owned >= 1) AS n_public,
       100 * n_public / nullif(count(*), 0) AS public_pct,
       count(*) FILTER (num_games_owned = 0) AS n_private,
       100 * n_private / nullif(count(num_games_owned), 0) AS private_pct,
       (SELECT first(rate ORDER BY lo_games) - last(rate ORDER BY lo_games)
        FROM {{rate_by_library}})
           AS drop_points,
       (SELECT count(*) FROM gaps) AS n_games, (SELECT count(*) FROM gaps WHERE holds) AS n_holding,
       (SELECT median(gap) FROM gaps) AS median_gap
FROM reviews
