WITH gaps AS {{refund_gap_by_game}}
SELECT avg(score) AS overall_rate, avg(score) FILTER (playtime_at_review < 120) AS under_rate,
       avg(score) FILTER (playtime_at_review >= 120) AS over_rate,
       (SELECT count(*) FROM gaps) AS n_games, (SELECT count(*) FROM gaps WHERE holds) AS n_holding,
       (SELECT median(gap) FROM gaps) AS median_gap, count(*) FILTER (refunded) AS n_refunded,
       100 * avg(refunded::INTEGER) AS refunded_pct, avg(score) FILTER (refunded) AS refunded_rate,
       avg(score) FILTER (NOT refunded) AS kept_rate,
       median(playtime_at_review::DOUBLE) FILTER (refunded) AS refunded_median_minutes
FROM {{parts/measured_reviews}}
