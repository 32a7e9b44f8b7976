-- Without the two surrogate keys.
SELECT app_id, g.title, developer_name, medium
FROM game_master g
LEFT JOIN (SELECT * FROM studio_bridge WHERE is_game_pointer) USING (app_id)
LEFT JOIN (SELECT * FROM media_affinity WHERE is_chosen) USING (app_id)
