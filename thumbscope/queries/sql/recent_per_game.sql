SELECT recommendationid, app_id, timestamp_created,
       row_number() OVER (
           PARTITION BY app_id ORDER BY timestamp_created DESC NULLS LAST, recommendationid
       )::INTEGER AS recency_rank
FROM reviews QUALIFY recency_rank <= 500
