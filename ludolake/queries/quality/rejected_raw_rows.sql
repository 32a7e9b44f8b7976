-- Without the wording of the reason.
SELECT 'clean_studios' AS table_name, seq FROM studio_rows ANTI JOIN accepted_studio_rows USING (seq)
UNION ALL SELECT 'clean_player_counts', seq FROM player_counts ANTI JOIN accepted_player_counts USING (seq)
UNION ALL SELECT 'clean_store_games', seq
FROM store_scrape ANTI JOIN (SELECT seq FROM accepted_game_rows WHERE file = 'store') USING (seq)
UNION ALL SELECT 'clean_game_details', seq
FROM store_details ANTI JOIN (SELECT seq FROM accepted_game_rows WHERE file = 'details') USING (seq)
UNION ALL SELECT 'clean_game_usage', seq
FROM usage_stats ANTI JOIN (SELECT seq FROM accepted_game_rows WHERE file = 'usage') USING (seq)
UNION ALL SELECT 'clean_movies', seq FROM movie_rows ANTI JOIN clean_movies USING (seq)
UNION ALL SELECT 'clean_series', seq FROM series_rows ANTI JOIN clean_series USING (seq)
