SELECT integers['id'] AS id, integers['user_id'] AS user_id, texts['user_login'] AS user_login,
       texts['user_name'] AS user_name, integers['game_id'] AS game_id, texts['game_name'] AS game_name,
       texts['type'] AS type, texts['title'] AS title, integers['viewer_count'] AS viewer_count,
       texts['started_at'] AS started_at, texts['language'] AS language, texts['thumbnail_url'] AS thumbnail_url,
       try_cast(record -> 'tag_ids' AS VARCHAR[]) AS tag_ids, flags['is_mature'] AS is_mature, snapshot_ts
FROM landed_records
WHERE is_last AND source = 'streams'
