WITH pairs AS (
    SELECT app_id, title FROM clean_player_counts
    UNION SELECT app_id, title FROM clean_store_games
    UNION SELECT app_id, title FROM clean_game_details
    UNION SELECT app_id, title FROM clean_game_usage
)
SELECT app_id, title, count(*) OVER (PARTITION BY app_id) AS titles_of_id,
       count(*) OVER (PARTITION BY title) AS ids_of_title, master.app_id IS NOT NULL AS in_master
FROM pairs LEFT JOIN game_master master USING (app_id, title)
