WITH taken AS (
    SELECT voted_up, least(floor(minutes_after / 30), 39) AS bin_no
    FROM {{parts/measured_reviews}} WHERE voted_up IS NOT NULL AND minutes_after IS NOT NULL
), bins AS (
    SELECT voted_up, count(*) AS n_class, unnest(range(40))::INTEGER AS bin_no
    FROM taken GROUP BY voted_up
)
SELECT voted_up, bins.bin_no, bins.bin_no / 2 AS lo_hours, count(taken.bin_no) AS n_reviews,
       n_reviews / n_class * 2 AS density
FROM bins LEFT JOIN taken USING (voted_up, bin_no) GROUP BY voted_up, bins.bin_no, n_class
