SELECT 'playtime' AS figure, lo_minutes::VARCHAR AS label, rate AS value FROM {{rate_by_playtime}}
UNION ALL SELECT 'library', lo_games::VARCHAR, rate FROM {{rate_by_library}}
UNION ALL SELECT 'daily', review_day::VARCHAR, rate FROM {{parts/largest_game_days}}
UNION ALL SELECT 'length', unnest(['pos', 'neg']), unnest([len_pos, len_neg]) FROM {{report_facts}}
UNION ALL SELECT 'after', label, value FROM {{after_review_study}}
UNPIVOT INCLUDE NULLS (
    value FOR label IN (median_pos, median_neg, stopped_pos, stopped_neg, stayed_pos, stayed_neg)
)
