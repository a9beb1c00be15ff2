WITH counted AS (
    SELECT app_id, (timestamp_created AT TIME ZONE 'UTC')::DATE AS review_day,
           100 * voted_up::INTEGER AS verdict,
           row_number() OVER (PARTITION BY app_id ORDER BY timestamp_created, review_id) AS place,
           count(*) OVER (PARTITION BY app_id) AS n
    FROM review_history
    WHERE voted_up IS NOT NULL AND timestamp_created <= TIMESTAMPTZ '2025-10-01 00:00:00+00'
)
SELECT app_id, count(*) AS n_reviews, min(review_day) AS first_day, max(review_day) AS last_day,
       avg(verdict) AS lifetime_rate,
       avg(verdict) FILTER (place <= 500) AS launch_rate,
       avg(verdict) FILTER (place > n - 500) AS recent_rate,
       if(first_day < last_day, 365 * regr_slope(verdict, review_day - DATE '2020-01-01'), NULL) AS slope
FROM counted GROUP BY app_id
