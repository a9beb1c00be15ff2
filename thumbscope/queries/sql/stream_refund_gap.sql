WITH counted AS (
    SELECT app_id, is_new, playtime_at_review < 120 AS under,
           100 * voted_up::INTEGER::DOUBLE AS score
    FROM (
        SELECT *, false AS is_new FROM reviews
        UNION ALL BY NAME
        SELECT *, true AS is_new
        FROM {{parts/first_deliveries}} ANTI JOIN reviews USING (recommendationid)
    )
    WHERE app_id IS NOT NULL AND playtime_at_review IS NOT NULL AND voted_up IS NOT NULL
)
SELECT app_id, count(*) FILTER (under) AS n_under, count(*) FILTER (NOT under) AS n_over,
       count(*) FILTER (is_new) AS n_new,
       avg(score) FILTER (NOT under) - avg(score) FILTER (under) AS gap
FROM counted GROUP BY app_id HAVING least(n_under, n_over) >= 30
