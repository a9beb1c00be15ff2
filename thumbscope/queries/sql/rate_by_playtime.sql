SELECT lo_minutes, hi_minutes, count(*) AS n_reviews, avg(score) AS rate,
       lo_minutes < 120 AS in_refund_window
FROM {{parts/measured_reviews}}
JOIN (VALUES (0, 30), (30, 60), (60, 120), (120, 600), (600, 3000), (3000, NULL))
    buckets(lo_minutes, hi_minutes)
    ON playtime_at_review >= lo_minutes AND (playtime_at_review < hi_minutes OR hi_minutes IS NULL)
GROUP BY lo_minutes, hi_minutes
