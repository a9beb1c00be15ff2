SELECT scope_name, recommendationid, app_id, language, steam_purchase, voted_up
FROM (
    SELECT 'everything' AS scope_name, * FROM reviews
    UNION ALL SELECT 'english_store', * FROM reviews WHERE language = 'english' AND steam_purchase
    UNION ALL SELECT 'negative_elsewhere', * FROM reviews WHERE NOT voted_up AND NOT steam_purchase
)
