SELECT app_id, min(review_day) AS first_day, max(review_day) AS last_day, count(*) AS n_days,
       min(rate) AS lowest_rate
FROM {{daily_rate}} GROUP BY app_id
