WITH taken AS (
    SELECT voted_up, greatest(chars, 1) AS chars
    FROM {{parts/measured_reviews}} WHERE voted_up IS NOT NULL AND chars <= 3162
), bins AS (
    SELECT *, pow(10, 3.5 * bin_no / 44) AS lo_chars, pow(10, 3.5 * (bin_no + 1) / 44) AS hi_chars
    FROM (
        SELECT voted_up, count(*) AS n_class, unnest(range(44))::INTEGER AS bin_no
        FROM taken GROUP BY voted_up
    )
)
SELECT b.voted_up, bin_no, lo_chars, hi_chars, count(chars) AS n_reviews,
       n_reviews / n_class / (hi_chars - lo_chars) AS density
FROM bins b LEFT JOIN taken t ON t.voted_up = b.voted_up AND chars >= lo_chars AND chars < hi_chars
GROUP BY b.voted_up, bin_no, lo_chars, hi_chars, n_class
