WITH correlations AS (SELECT * FROM {{game_rank_correlations}} WHERE basis = 'sample')
SELECT avg(score) FILTER (written_during_early_access) AS early_rate,
       avg(score) FILTER (NOT written_during_early_access) AS other_rate,
       (SELECT c.comparable_games FROM {{pooled_vs_within}} c WHERE contrast = 'early_access')
           AS comparable_games,
       avg(score) FILTER (received_for_free) AS free_rate,
       avg(score) FILTER (NOT received_for_free) AS paid_rate,
       (SELECT rho FROM correlations WHERE factor = 'price') AS price_rho,
       (SELECT rho FROM correlations WHERE factor = 'critic') AS critic_rho,
       (SELECT mode_pct FROM {{default_value_share}}
        WHERE column_name = 'weighted_vote_score' AND n_mode > 0) AS score_mode_pct,
       (SELECT min(rate) FROM {{parts/largest_game_days}}) AS lowest_day_rate
FROM {{parts/measured_reviews}}
