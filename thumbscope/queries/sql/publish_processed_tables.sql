SELECT app_id, name, genres, release_date, count(recommendationid) AS n_reviews,
       count(recommendationid) - count(review) AS n_null_text,
       coalesce(sum(strlen(review)), 0)::BIGINT AS review_bytes,
       min(timestamp_created) AS first_created
FROM games FULL JOIN reviews USING (app_id) GROUP BY ALL
