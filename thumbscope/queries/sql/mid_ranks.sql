SELECT recommendationid, chars::INTEGER AS review_length,
       (rank() OVER by_length + count(*) OVER by_length) / 2 AS length_rank,
       CASE WHEN playtime_at_review IS NOT NULL
            THEN (rank() OVER by_playtime + count(*) OVER by_playtime) / 2 END AS playtime_rank
FROM {{parts/measured_reviews}}
WINDOW by_length AS (ORDER BY chars), by_playtime AS (ORDER BY playtime_at_review NULLS LAST)
