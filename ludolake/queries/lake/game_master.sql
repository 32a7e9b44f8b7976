WITH candidates AS (
    SELECT 1 AS priority, u.*, p.owners_estimate, s.total_ratings, s.positivity, s.revenue_thirdparty,
           d.required_age, d.is_free, d.dlc, d.has_dlc, d.metacritic_score, d.total_nr_recommendations,
           d.release_date, d.tag1, d.tag2, d.tag3, d.detailed_description, d.pc_requirements_minimum
    FROM clean_game_usage u
    LEFT JOIN clean_player_counts p USING (app_id)
    LEFT JOIN clean_store_games s USING (app_id)
    LEFT JOIN clean_game_details d USING (app_id)
    UNION ALL BY NAME
    SELECT 2 AS priority, * FROM clean_store_games ANTI JOIN clean_game_usage USING (app_id)
), games AS (
    SELECT * REPLACE (coalesce(total_ratings, total_nr_recommendations) AS total_ratings)
    FROM candidates
    QUALIFY row_number() OVER (PARTITION BY title ORDER BY priority, app_id) = 1
)
SELECT app_id, title, genre1, genre2, genre3, developer1, developer2, developer3, publisher1, publisher2, publisher3,
       action, adventure, action_and_adventure, has_another_developer, has_publisher, owners,
       average_playtime_forever, average_playtime_2weeks, median_playtime_forever, median_playtime_2weeks,
       current_price, initial_price, discount, ccu, languages, owners_estimate, total_ratings, positivity,
       required_age, is_free, dlc, has_dlc, metacritic_score, total_nr_recommendations, release_date,
       tag1, tag2, tag3, detailed_description, pc_requirements_minimum, revenue_thirdparty,
       try((initial_price * total_ratings * 50)::DECIMAL(20, 2)) AS revenue_reviews,
       try((initial_price * owners_estimate)::DECIMAL(20, 2)) AS revenue_owners
FROM games
