WITH cases(factor, basis) AS (
    VALUES ('price', 'sample'), ('price', 'population'),
           ('critic', 'sample'), ('critic', 'population')
), pairs AS (
    SELECT factor, basis, x, y
    FROM (
        SELECT CASE WHEN price_final_usd > 0 AND NOT isnan(price_final_usd) THEN price_final_usd END
                   AS price,
               metacritic_score::DOUBLE AS critic, sample_rate AS "sample",
               population_rate AS population
        FROM {{game_rates}}
    ) UNPIVOT (x FOR factor IN (price, critic)) UNPIVOT (y FOR basis IN ("sample", population))
), ranked AS (
    SELECT factor, basis,
           rank() OVER (PARTITION BY factor, basis ORDER BY x)
               + count(*) OVER (PARTITION BY factor, basis, x) / 2 AS rank_x,
           rank() OVER (PARTITION BY factor, basis ORDER BY y)
               + count(*) OVER (PARTITION BY factor, basis, y) / 2 AS rank_y
    FROM pairs
)
SELECT factor, basis, count(rank_x) AS n_games, nullif(corr(rank_x, rank_y), 'NaN'::DOUBLE) AS rho
FROM cases LEFT JOIN ranked USING (factor, basis) GROUP BY factor, basis
