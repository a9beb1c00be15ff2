SELECT count(timestamp_created) AS n_checked, count(future) AS n_future,
       max(future) AS latest_created
FROM (
    SELECT timestamp_created,
           CASE WHEN timestamp_created > TIMESTAMPTZ '2026-01-01 00:00:00+00'
                THEN timestamp_created END AS future
    FROM staged_reviews
)
