SELECT app_id, (timestamp_created AT TIME ZONE 'UTC')::DATE AS review_day, count(*) AS n_reviews,
       avg(100 * voted_up::INTEGER::DOUBLE) AS rate, coalesce(rate < 60, false) AS is_low
FROM {{parts/first_deliveries}} WHERE app_id IS NOT NULL AND timestamp_created IS NOT NULL
GROUP BY app_id, review_day HAVING n_reviews >= 10
