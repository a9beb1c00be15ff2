SELECT entry_no, app_id,
       CASE status WHEN 'done' THEN 'skip' WHEN 'in_progress' THEN 'resume' ELSE 'start' END
           AS next_action,
       CASE next_action WHEN 'resume' THEN coalesce(nullif(last_cursor, ''), '*')
            WHEN 'start' THEN '*' END AS start_cursor,
       CASE WHEN next_action = 'start' THEN 0 ELSE reviews_written END AS reviews_so_far,
       next_action = 'start' AS needs_guard
FROM game_catalog LEFT JOIN fetch_manifest USING (app_id)
