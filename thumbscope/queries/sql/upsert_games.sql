WITH newest AS (
    SELECT * EXCLUDE (snapshot_id) FROM staged_games WHERE app_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY snapshot_id DESC) = 1
)
SELECT *, 'kept' AS outcome FROM games ANTI JOIN newest USING (app_id)
UNION ALL BY NAME SELECT *, 'replaced' AS outcome FROM newest SEMI JOIN games USING (app_id)
UNION ALL BY NAME SELECT *, 'inserted' AS outcome FROM newest ANTI JOIN games USING (app_id)
