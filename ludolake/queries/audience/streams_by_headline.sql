SELECT s.id AS stream_id, snapshot_ts, app_id, title, user_name, language, viewer_count,
       coalesce(game_name = title, false) AS same_game_name
FROM clean_streams s JOIN game_master USING (title)
