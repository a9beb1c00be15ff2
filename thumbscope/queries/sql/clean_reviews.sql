WITH first_copies AS (
    SELECT app_id, record AS r, record ->> '$.recommendationid' AS recommendationid
    FROM {{parts/review_file_lines}} WHERE record IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY recommendationid ORDER BY file_name, line_id) = 1
), whole_numbers AS (
    SELECT *, list_transform(
        json_extract_string(r, [
            '$.votes_up', '$.votes_funny', '$.comment_count', '$.author.num_games_owned',
            '$.author.num_reviews', '$.author.playtime_forever', '$.author.playtime_last_two_weeks',
            '$.author.playtime_at_review'
        ]),
        lambda x: CASE WHEN regexp_full_match(x, '-?\d+(\.0*)?') THEN TRY_CAST(x AS BIGINT) END
    ) AS whole
    FROM first_copies
)
SELECT recommendationid, app_id, r ->> '$.language' AS language, r ->> '$.review' AS review,
       to_timestamp(TRY_CAST(r ->> '$.timestamp_created' AS BIGINT)) AS timestamp_created,
       to_timestamp(TRY_CAST(r ->> '$.timestamp_updated' AS BIGINT)) AS timestamp_updated,
       TRY_CAST(r ->> '$.voted_up' AS BOOLEAN) AS voted_up,
       whole[1] AS votes_up, whole[2] AS votes_funny,
       nullif(TRY_CAST(r ->> '$.weighted_vote_score' AS DOUBLE), 'NaN'::DOUBLE)
           AS weighted_vote_score,
       whole[3] AS comment_count,
       TRY_CAST(r ->> '$.steam_purchase' AS BOOLEAN) AS steam_purchase,
       TRY_CAST(r ->> '$.received_for_free' AS BOOLEAN) AS received_for_free,
       TRY_CAST(r ->> '$.refunded' AS BOOLEAN) AS refunded,
       TRY_CAST(r ->> '$.written_during_early_access' AS BOOLEAN) AS written_during_early_access,
       TRY_CAST(r ->> '$.primarily_steam_deck' AS BOOLEAN) AS primarily_steam_deck,
       r ->> '$.author.steamid' AS steamid, whole[4] AS num_games_owned, whole[5] AS num_reviews,
       whole[6] AS playtime_forever, whole[7] AS playtime_last_two_weeks,
       whole[8] AS playtime_at_review,
       to_timestamp(TRY_CAST(r ->> '$.author.last_played' AS BIGINT)) AS last_played
FROM whole_numbers
