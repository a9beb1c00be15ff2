WITH names AS (
    SELECT unnest([
        'weighted_vote_score', 'votes_up', 'votes_funny', 'comment_count', 'num_games_owned',
        'num_reviews', 'playtime_last_two_weeks', 'playtime_at_review'
    ]) AS column_name, (SELECT count(*) FROM reviews) AS n_rows
), counts AS (
    SELECT column_name, x::DOUBLE AS x, count(*) AS n
    FROM reviews UNPIVOT (x FOR column_name IN (
        weighted_vote_score, votes_up, votes_funny, comment_count, num_games_owned, num_reviews,
        playtime_last_two_weeks, playtime_at_review))
    WHERE NOT isnan(x) GROUP BY ALL
)
SELECT column_name, first(x ORDER BY n DESC, x) AS mode_value, coalesce(max(n), 0) AS n_mode,
       n_rows - coalesce(sum(n), 0)::BIGINT AS n_null, 100 * n_mode / nullif(n_rows, 0) AS mode_pct
FROM names LEFT JOIN counts USING (column_name) GROUP BY column_name, n_rows
