WITH gate AS (SELECT bool_and(passed) AS promoted FROM {{contract_report}}),
sizes(table_name, promoted, n_rows, n_games) AS (
    SELECT 'reviews', false, count(*), count(DISTINCT app_id) FROM reviews
    UNION ALL SELECT 'games', false, count(*), count(DISTINCT app_id) FROM games
    UNION ALL SELECT 'reviews', true, count(*), count(DISTINCT app_id) FROM staged_reviews
    UNION ALL SELECT 'games', true, count(*), count(DISTINCT app_id) FROM staged_games
)
SELECT * FROM sizes SEMI JOIN gate USING (promoted)
