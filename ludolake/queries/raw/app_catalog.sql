SELECT source, snapshot_ts, integers['appid'] AS app_id, texts['name'] AS name
FROM landed_records
WHERE is_last AND source IN ('usage_index', 'app_list')
