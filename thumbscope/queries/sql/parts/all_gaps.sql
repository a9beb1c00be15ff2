-- The gap of each finding in each game that qualifies for it.
SELECT 'refund' AS finding, app_id, gap FROM {{refund_gap_by_game}}
UNION ALL SELECT 'after_review', app_id, gap FROM {{after_review_gap_by_game}}
UNION ALL SELECT 'length', app_id, gap FROM {{length_gap_by_game}}
UNION ALL SELECT 'library', app_id, gap FROM {{library_gap_by_game}}
