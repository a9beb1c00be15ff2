WITH admitted AS (
    SELECT * FROM staged_reviews SEMI JOIN games USING (app_id)
    WHERE recommendationid IS NOT NULL AND language IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY recommendationid ORDER BY delivery_id) = 1
)
SELECT recommendationid, app_id, language, timestamp_created, voted_up, votes_up, playtime_forever,
       is_new
FROM (
    SELECT *, false AS is_new FROM reviews
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM admitted ANTI JOIN reviews USING (recommendationid)
)
