WITH children(relation, orphan_value) AS (
    SELECT 'game_studio', unnest(list_distinct([developer1, developer2, developer3])) FROM game_master
    UNION ALL SELECT 'stream_game', game_name FROM clean_streams
    UNION ALL SELECT 'players_game', app_id::VARCHAR FROM clean_player_counts
    UNION ALL SELECT 'details_game', app_id::VARCHAR FROM clean_game_details
    UNION ALL SELECT 'movie_genre', genre_1::VARCHAR FROM clean_movies
    UNION ALL SELECT 'series_genre', genre_1::VARCHAR FROM clean_series
), parents(relation, orphan_value) AS (
    SELECT 'game_studio', developer_name FROM clean_studios
    UNION ALL SELECT 'stream_game', title FROM game_master
    UNION ALL SELECT unnest(['players_game', 'details_game']), app_id::VARCHAR FROM game_master
    UNION ALL SELECT medium || '_genre', id::VARCHAR FROM media_genres
)
SELECT relation, orphan_value, count(*) AS child_rows
FROM children ANTI JOIN parents USING (relation, orphan_value)
WHERE orphan_value <> ''
GROUP BY ALL
