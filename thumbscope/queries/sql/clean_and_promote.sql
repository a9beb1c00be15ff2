WITH r AS {{clean_reviews}}, g AS {{clean_metadata}}
SELECT app_id, name, release_date, total_reviews, count(recommendationid) AS n_reviews,
       count(*) FILTER (voted_up) AS n_recommended,
       coalesce(sum(length(review)), 0)::BIGINT AS review_chars,
       max(timestamp_created) AS last_created
FROM g LEFT JOIN r USING (app_id)
WHERE (SELECT count(*) > 0 AND count(*) = count(recommendationid || language) FROM r)
  AND (SELECT count(*) = count(DISTINCT app_id) FROM g)
  AND NOT EXISTS (FROM r ANTI JOIN g USING (app_id))
GROUP BY ALL
