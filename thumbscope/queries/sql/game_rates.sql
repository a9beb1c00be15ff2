SELECT app_id, name, price_final_usd, metacritic_score, count(recommendationid) AS n_reviews,
       avg(score) AS sample_rate,
       CASE WHEN total_reviews > 0 THEN 100 * total_positive::DOUBLE / total_reviews END
           AS population_rate,
       CASE WHEN total_reviews > 0 THEN 100 * n_reviews / total_reviews END AS coverage_pct
FROM games LEFT JOIN {{parts/measured_reviews}} USING (app_id)
GROUP BY app_id, name, price_final_usd, metacritic_score, total_positive, total_reviews
