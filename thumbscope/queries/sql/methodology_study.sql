SELECT count(*) AS n_reviews, (SELECT count(*) FROM games) AS n_games,
       count(DISTINCT language) AS n_languages,
       100 * avg((language = 'english')::INTEGER) AS english_pct,
       (SELECT coalesce(list(language ORDER BY size_rank), [])
        FROM {{language_profile}} WHERE in_top)
           AS top_languages,
       avg(score) AS overall_rate, avg(score) FILTER (written_during_early_access) AS early_rate,
       avg(score) FILTER (NOT written_during_early_access) AS other_rate,
       (SELECT c.n_games FROM {{pooled_vs_within}} c WHERE contrast = 'early_access')
           AS comparable_games
FROM {{parts/measured_reviews}}
