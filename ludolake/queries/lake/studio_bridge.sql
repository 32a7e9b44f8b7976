-- Without the two surrogate keys.
SELECT app_id, title, developer_name,
       developer_name = min(developer_name) OVER (PARTITION BY app_id) AS is_game_pointer,
       app_id = min(app_id) OVER (PARTITION BY developer_name) AS is_studio_pointer
FROM game_master JOIN studio_dimension ON developer_name IN (developer1, developer2, developer3)
