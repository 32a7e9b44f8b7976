SELECT snapshot_ts, pos AS game_rank, integers['id'] AS id, texts['name'] AS name
FROM landed_records
WHERE response_id IN (
    SELECT max(response_id)
    FROM judged_responses
    WHERE is_last AND outcome = 'ok' AND source = 'top_games'
    GROUP BY snapshot_ts
)
