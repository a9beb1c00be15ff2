WITH training AS {{model_features}}, scales AS (
    SELECT [avg(log_playtime), avg(log_review_len), avg(log_votes_up), avg(has_funny)] AS means,
           list_transform(
               [stddev_pop(log_playtime), stddev_pop(log_review_len), stddev_pop(log_votes_up),
                stddev_pop(has_funny)],
               lambda s: if(s = 0, 1, s)
           ) AS deviations,
           count(DISTINCT app_id)::INTEGER AS n_indicators
    FROM training
), indicators AS (
    SELECT app_id, (row_number() OVER (ORDER BY app_id::VARCHAR) - 1)::INTEGER AS game_index
    FROM training GROUP BY app_id
), usable AS (
    SELECT DISTINCT *, (SELECT scales FROM scales) AS s FROM staged_reviews
    WHERE voted_up IS NOT NULL AND votes_funny IS NOT NULL AND playtime_at_review >= 0
      AND votes_up >= 0
)
SELECT delivery_id, app_id,
       (ln(1 + playtime_at_review::DOUBLE) - s.means[1]) / s.deviations[1] AS z_playtime,
       (ln(1 + coalesce(length(review), 0)) - s.means[2]) / s.deviations[2] AS z_length,
       (ln(1 + votes_up::DOUBLE) - s.means[3]) / s.deviations[3] AS z_votes,
       ((votes_funny >= 1)::INTEGER - s.means[4]) / s.deviations[4] AS z_funny,
       game_index, s.n_indicators
FROM usable LEFT JOIN indicators USING (app_id)
