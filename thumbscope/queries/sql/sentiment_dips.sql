WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY review_day) AS day_no,
           day_no - row_number() OVER (PARTITION BY app_id, is_low ORDER BY review_day) AS run,
           count(*) OVER (PARTITION BY app_id) AS days_of_game
    FROM {{daily_rate}}
)
SELECT app_id, min(review_day) AS first_day, max(review_day) AS last_day, count(*) AS n_days,
       sum(n_reviews)::BIGINT AS n_reviews, min(rate) AS lowest_rate,
       min(day_no) > 1 AS has_baseline, max(day_no) < max(days_of_game) AS recovered
FROM numbered WHERE is_low GROUP BY app_id, run
