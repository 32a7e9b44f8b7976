-- Without streamed_games_id, which is any number unique to the row.
SELECT s.id AS stream_id, s.snapshot_ts, g.app_id, g.title, s.user_name, s.language, s.viewer_count
FROM clean_streams s JOIN game_master g ON s.game_name = g.title
