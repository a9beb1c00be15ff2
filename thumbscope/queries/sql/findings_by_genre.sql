SELECT genre, finding, count(*) AS n_games, count(*) FILTER (gap > 0) AS n_holding,
       100 * n_holding / n_games AS holding_pct, median(gap) AS median_gap
FROM (SELECT app_id, unnest(list_distinct(genres)) AS genre FROM games)
JOIN {{parts/all_gaps}} USING (app_id)
GROUP BY genre, finding
