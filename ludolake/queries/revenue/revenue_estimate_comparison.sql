WITH estimates AS (
    SELECT measure, amount::DOUBLE AS x
    FROM (SELECT revenue_owners, revenue_reviews FROM game_master WHERE revenue_owners IS NOT NULL)
    UNPIVOT (amount FOR measure IN (revenue_owners, revenue_reviews))
    UNION ALL VALUES ('revenue_owners', NULL), ('revenue_reviews', NULL)
)
SELECT measure, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM estimates
GROUP BY measure
