WITH rules(rule_name, severity, n_failed) AS (
    SELECT 'required', 'hard', count(*) FILTER (NOT present) FROM {{check_structure}}
    UNION ALL SELECT 'not_null', 'hard', sum(n_null) FROM {{check_structure}} WHERE must_be_filled
    UNION ALL SELECT 'unique', 'hard', count(*) FROM {{check_unique}}
    UNION ALL SELECT 'orphans', 'hard', count(*) FROM {{orphan_keys}}
    UNION ALL SELECT 'empty', 'hard', (review_rows = 0)::INTEGER + (game_rows = 0)::INTEGER
              FROM {{check_row_counts}}
    UNION ALL SELECT 'range', 'soft', sum(n_failed) FROM {{check_ranges}}
    UNION ALL SELECT 'ceiling', 'soft', over_ceiling::INTEGER FROM {{check_row_counts}}
    UNION ALL SELECT 'totals', 'soft', count(*) FROM {{check_totals}}
    UNION ALL SELECT 'future', 'soft', n_future FROM {{check_future_timestamps}}
)
SELECT rule_name, severity, n_failed::BIGINT AS n_failed,
       bool_and(severity = 'soft' OR n_failed = 0) OVER () AS passed
FROM rules
