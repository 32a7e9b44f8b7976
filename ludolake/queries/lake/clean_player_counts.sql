SELECT app_id, title, owners_estimate
FROM (SELECT * FROM accepted_player_counts QUALIFY seq = min(seq) OVER (PARTITION BY app_id))
QUALIFY seq = min(seq) OVER (PARTITION BY title)
