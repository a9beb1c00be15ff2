WITH records AS (
    SELECT record FROM {{parts/review_file_lines}} WHERE record IS NOT NULL
), fields AS (
    SELECT e.key AS field_path, e.type FROM records, json_each(record) e
    UNION ALL
    SELECT 'author.' || e.key, e.type FROM records, json_each(record, '$.author') e
    WHERE json_type(record, '$.author') = 'OBJECT'
)
SELECT field_path, count(*) AS n_present, count(*) FILTER (type = 'NULL') AS n_null,
       (SELECT count(*) FROM records) - count(*) AS n_absent,
       field_path IN (
           'recommendationid', 'app_id', 'language', 'review', 'timestamp_created',
           'timestamp_updated', 'voted_up', 'votes_up', 'votes_funny', 'weighted_vote_score',
           'comment_count', 'steam_purchase', 'received_for_free', 'refunded',
           'written_during_early_access', 'primarily_steam_deck', 'author', 'author.steamid',
           'author.num_games_owned', 'author.num_reviews', 'author.playtime_forever',
           'author.playtime_last_two_weeks', 'author.playtime_at_review', 'author.last_played'
       ) AS kept
FROM fields GROUP BY field_path
