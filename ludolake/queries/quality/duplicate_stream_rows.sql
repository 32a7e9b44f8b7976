SELECT id, snapshot_ts, user_id, game_name, title, viewer_count,
       count(*) OVER (PARTITION BY id, user_id, user_login, user_name, game_id, game_name, type, title, viewer_count,
                                   started_at, language, thumbnail_url, tag_ids, is_mature) AS copies
FROM stream_polls
QUALIFY copies > 1
