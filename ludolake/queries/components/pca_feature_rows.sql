WITH observed AS (
    SELECT app_id, genre1, has_successful_media, total_ratings, positivity, metacritic_score,
           total_nr_recommendations, initial_price, required_age, revenue_thirdparty, revenue_reviews,
           revenue_owners, has_another_developer, has_publisher, has_dlc, owners_estimate, average_playtime_forever,
           average_playtime_2weeks, median_playtime_forever, median_playtime_2weeks, ccu, media_vote_average,
           media_vote_count, media_popularity, viewer_count, year(release_date) AS release_year,
           month(release_date) AS release_month
    FROM game_master
    LEFT JOIN streamed_games USING (app_id)
    LEFT JOIN (SELECT * FROM media_affinity WHERE is_chosen) USING (app_id)
)
SELECT app_id, genre1, has_successful_media, COLUMNS(* EXCLUDE (app_id, genre1, has_successful_media))::DOUBLE
FROM observed
