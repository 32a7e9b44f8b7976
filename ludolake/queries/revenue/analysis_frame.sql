SELECT app_id, g.title, genre1, genre2, developer1, total_ratings, positivity, revenue_thirdparty, revenue_reviews,
       action, adventure, action_and_adventure, has_another_developer, has_publisher, owners, owners_estimate,
       revenue_owners, average_playtime_forever, average_playtime_2weeks, median_playtime_forever, current_price,
       initial_price, is_free, metacritic_score, total_nr_recommendations, release_date, tag1, tag2, tag3, has_dlc,
       media_vote_average, media_vote_count, media_popularity, has_successful_media, developer_name
FROM game_master g
LEFT JOIN (SELECT * FROM studio_bridge WHERE is_game_pointer) USING (app_id)
LEFT JOIN (SELECT * FROM media_affinity WHERE is_chosen) USING (app_id)
