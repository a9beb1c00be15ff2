SELECT language, count(*) AS n_reviews, 100 * count(*) / sum(count(*)) OVER () AS share_pct,
       avg(score) AS rate,
       row_number() OVER (ORDER BY count(*) DESC, language)::INTEGER AS size_rank,
       size_rank <= 8 AS in_top
FROM {{parts/measured_reviews}} GROUP BY language
