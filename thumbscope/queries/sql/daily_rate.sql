SELECT app_id, review_day, count(*) AS n_reviews, avg(score) AS rate,
       coalesce(rate < 60, false) AS is_low
FROM {{parts/measured_reviews}} WHERE review_day IS NOT NULL
GROUP BY app_id, review_day HAVING n_reviews >= 10
