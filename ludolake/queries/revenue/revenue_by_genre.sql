SELECT genre1, count(*) AS game_count, sum(revenue_reviews)::DECIMAL(30, 2) AS revenue_sum,
       avg(revenue_reviews) AS revenue_mean, median(revenue_reviews::DOUBLE) AS revenue_median,
       genre1 IN ('RPG', 'Massively Multiplayer', 'Animation & Modeling', 'Free to Play', 'NaN', 'Utilities')
           AS is_excluded
FROM game_master
WHERE revenue_reviews IS NOT NULL AND genre1 IS NOT NULL
GROUP BY genre1
