SELECT snapshot_id, app_id, total_positive, total_negative, total_reviews,
       coalesce(total_positive, 0) + coalesce(total_negative, 0) - coalesce(total_reviews, 0)
           AS excess
FROM staged_games WHERE excess > 0
