SELECT app_id, count(*) AS n_reviews, count(*) FILTER (is_future) AS n_future,
       min(review_day) FILTER (NOT is_future) AS first_day,
       max(review_day) FILTER (NOT is_future) AS last_day,
       (last_day - first_day + 1)::INTEGER AS days_seen,
       if(first_day < release_date, 0, first_day - release_date)::INTEGER AS days_unseen,
       if(total_reviews < n_reviews, NULL, total_reviews - n_reviews) AS reviews_unseen
FROM (
    SELECT *, timestamp_created > TIMESTAMPTZ '2025-10-01 00:00:00+00' AS is_future
    FROM {{parts/measured_reviews}}
) LEFT JOIN games USING (app_id)
GROUP BY app_id, release_date, total_reviews
