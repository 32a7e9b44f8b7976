SELECT app_id, genre1, release_date, revenue_reviews, genre1 IN ('Indie', 'Adventure', 'Strategy') AS in_focus
FROM game_master
WHERE genre1 IS NOT NULL AND release_date IS NOT NULL AND revenue_reviews > 0 AND revenue_reviews < 823788700
