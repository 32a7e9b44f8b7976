SELECT row_number() OVER (ORDER BY revenue_owners DESC, app_id) AS place, app_id, title, revenue_owners, revenue_reviews
FROM game_master
WHERE revenue_owners IS NOT NULL
