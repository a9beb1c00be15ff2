WITH checked AS (
    SELECT landed_at, timestamp_created,
           s.app_id IS NULL OR recommendationid IS NULL OR language IS NULL AS null_key,
           s.app_id IS NOT NULL AND g.app_id IS NULL AS orphan,
           (NOT isnan(weighted_vote_score) AND weighted_vote_score NOT BETWEEN 0 AND 1)
               OR least(playtime_forever, playtime_at_review, votes_up, votes_funny,
                        comment_count) < 0
               AS out_of_range
    FROM staged_reviews s LEFT JOIN games g ON g.app_id = s.app_id
)
SELECT (landed_at AT TIME ZONE 'UTC')::DATE AS landed_day, count(*) AS n_rows,
       count(*) FILTER (null_key) AS n_null_key, count(*) FILTER (orphan) AS n_orphan,
       count(*) FILTER (out_of_range) AS n_range,
       count(*) FILTER (timestamp_created > landed_at) AS n_future,
       count(*) FILTER (NOT null_key AND NOT orphan) AS n_admitted
FROM checked GROUP BY landed_day
