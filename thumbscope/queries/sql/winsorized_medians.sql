SELECT voted_up, count(*) AS n_reviews, cap, count(*) FILTER (chars > cap) AS n_capped,
       median(chars) AS median_full, median(least(chars, cap)) AS median_capped
FROM (SELECT *, round(quantile_cont(chars, 0.9) OVER (), 6) AS cap FROM {{parts/measured_reviews}})
WHERE voted_up IS NOT NULL GROUP BY voted_up, cap
