WITH taken AS (
    SELECT playtime_at_review::HUGEINT AS played FROM reviews
    WHERE refunded AND playtime_at_review < 600
), bins AS (
    SELECT unnest(range(40))::INTEGER AS bin_no, low, width
    FROM (
        SELECT min(played) - if(min(played) = max(played), 30, 0) AS low,
               if(min(played) = max(played), 60, max(played) - min(played)) AS width
        FROM taken HAVING count(*) > 0
    )
)
SELECT bin_no, (low + bin_no * width / 40) / 60 AS lo_hours,
       (low + (bin_no + 1) * width / 40) / 60 AS hi_hours, count(played) AS n_reviews
FROM bins LEFT JOIN taken ON least((played - low) * 40 // width, 39) = bin_no
GROUP BY bin_no, low, width
