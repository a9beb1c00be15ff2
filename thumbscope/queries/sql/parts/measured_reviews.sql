-- The reviews with their vote as 0 or 100, their length, their play afterwards and their UTC day.
SELECT *, 100 * voted_up::INTEGER::DOUBLE AS score, coalesce(length(review), 0) AS chars,
       CASE WHEN playtime_forever < playtime_at_review THEN 0
            ELSE playtime_forever::HUGEINT - playtime_at_review END::DOUBLE AS minutes_after,
       (timestamp_created AT TIME ZONE 'UTC')::DATE AS review_day
FROM reviews
