SELECT recommendationid, app_id, voted_up::INTEGER AS label,
       ln(1 + playtime_at_review::DOUBLE) AS log_playtime,
       ln(1 + coalesce(length(review), 0)) AS log_review_len,
       ln(1 + votes_up::DOUBLE) AS log_votes_up, (votes_funny >= 1)::INTEGER AS has_funny
FROM reviews
WHERE voted_up IS NOT NULL AND votes_funny IS NOT NULL AND playtime_at_review >= 0 AND votes_up >= 0
