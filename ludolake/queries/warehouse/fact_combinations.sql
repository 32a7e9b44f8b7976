-- Every game with each of its studios and stream observations, and whether the studio points back to the game.
SELECT g.title, release_date, country, city, genre1, genre2, genre3, tag1, tag2, tag3, is_free, required_age,
       has_publisher, has_another_developer, developer_name, developer_type, has_dlc, initial_price, discount,
       revenue_owners, revenue_thirdparty, revenue_reviews, total_ratings AS total_ratings_store,
       positivity AS positivity_store, average_playtime_forever, median_playtime_forever,
       user_name, language, viewer_count, has_successful_media, is_studio_pointer
FROM game_master g
LEFT JOIN studio_bridge USING (app_id)
LEFT JOIN studio_dimension USING (developer_name)
LEFT JOIN streamed_games USING (app_id)
LEFT JOIN (SELECT * FROM media_affinity WHERE is_chosen) USING (app_id)
