WITH ranked AS (
    SELECT feature, label, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM {{model_features}}
    UNPIVOT (x FOR feature IN (log_playtime, log_review_len, log_votes_up, has_funny))
    WINDOW by_score AS (PARTITION BY feature ORDER BY x)
)
SELECT feature, count(*) FILTER (label = 1) AS n_pos, count(*) FILTER (label = 0) AS n_neg,
       (sum(mid_rank * label) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS auc,
       greatest(n_pos, n_neg) / nullif(n_pos + n_neg, 0) AS baseline
FROM (VALUES ('log_playtime'), ('log_review_len'), ('log_votes_up'), ('has_funny')) names(feature)
LEFT JOIN ranked USING (feature) GROUP BY feature
