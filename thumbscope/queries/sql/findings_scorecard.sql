SELECT finding, count(gap) AS n_games, count(*) FILTER (gap > 0) AS n_holding,
       100 * n_holding / nullif(n_games, 0) AS holding_pct, median(gap) AS median_gap
FROM (VALUES ('refund'), ('after_review'), ('length'), ('library')) findings(finding)
LEFT JOIN {{parts/all_gaps}} USING (finding)
GROUP BY finding
