SELECT country, genre1, count(*) AS game_count, sum(revenue_reviews)::DECIMAL(30, 2) AS revenue_reviews
FROM game_master
JOIN (SELECT DISTINCT app_id, country FROM studio_bridge JOIN studio_dimension USING (developer_name)) USING (app_id)
WHERE country IS NOT NULL AND genre1 IS NOT NULL
GROUP BY ALL
