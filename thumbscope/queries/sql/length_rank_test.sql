WITH ranked AS (
    SELECT voted_up, (rank() OVER by_length + count(*) OVER by_length) / 2 AS mid_rank,
           count(*) OVER (PARTITION BY chars) AS tied
    FROM {{parts/measured_reviews}} WHERE voted_up IS NOT NULL
    WINDOW by_length AS (ORDER BY chars)
), tested AS (
    SELECT count(*) FILTER (NOT voted_up) AS n_neg, count(*) FILTER (voted_up) AS n_pos,
           count(*)::DOUBLE AS n, nullif(n_neg::DOUBLE * n_pos, 0) AS pairs,
           sum(mid_rank) FILTER (NOT voted_up) - n_neg * (n_neg + 1) / 2 + 0 * pairs AS u,
           CASE WHEN max(tied) < n THEN (u - pairs / 2 - 0.5)
               / sqrt(pairs / 12 * (n + 1 - sum(pow(tied, 2) - 1) / (n * (n - 1)))) END AS z
    FROM ranked
), integrated AS (
    -- The normal tail beyond |z| by Simpson's rule, as there is no error function to call.
    SELECT *, 40 / (abs(z) + 4) / 4000 AS h, h / 3 / sqrt(2 * pi()) * list_sum(list_transform(
        range(4001),
        lambda i: if(i % 4000 = 0, 1, 2 + 2 * (i % 2)) * exp(-pow(abs(z) + i * h, 2) / 2)
    )) AS tail
    FROM tested
)
SELECT n_neg, n_pos, u, u / pairs AS effect_size, z,
       CASE WHEN z < 0 THEN 1 - tail WHEN tail < 1e-300 THEN 0 ELSE tail END AS p_value
FROM integrated
