WITH earning AS (SELECT app_id, title, revenue_reviews FROM game_master WHERE revenue_reviews IS NOT NULL)
SELECT *
FROM earning, (SELECT min(revenue_reviews) AS cut FROM (SELECT * FROM earning ORDER BY revenue_reviews DESC LIMIT 3))
WHERE revenue_reviews < cut
