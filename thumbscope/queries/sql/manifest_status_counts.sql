SELECT status, count(*) AS n_games, sum(reviews_written)::BIGINT AS reviews_written
FROM fetch_manifest GROUP BY status
