SELECT recommendationid, app_id, review_day, chars::INTEGER AS review_length,
       chars < 20 AS is_short,
       playtime_at_review / 60 AS hours_at_review, minutes_after / 60 AS hours_after,
       playtime_at_review < 120 AS in_refund_window, num_games_owned >= 1 AS public_profile,
       list_max(list_filter([0, 30, 60, 120, 600, 3000], lambda e: e <= playtime_at_review))
           AS playtime_bucket,
       list_max(list_filter([1, 10, 50, 200], lambda e: e <= num_games_owned)) AS library_bucket
FROM {{parts/measured_reviews}}
