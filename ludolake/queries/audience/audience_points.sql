SELECT g.title, genre1, revenue_reviews, user_name, viewer_count
FROM streamed_games JOIN game_master g USING (app_id)
WHERE user_name IS NOT NULL AND viewer_count IS NOT NULL AND genre1 IS NOT NULL AND revenue_reviews > 0
