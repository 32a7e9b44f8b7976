WITH ranks AS (
    SELECT snapshot_ts, id AS game_id, min(game_rank) AS game_rank FROM top_games_by_poll GROUP BY ALL
), candidates AS (
    SELECT snapshot_ts, game_id, id AS stream_id, max(viewer_count) AS viewer_count FROM stream_polls GROUP BY ALL
)
SELECT snapshot_ts, game_rank, game_id,
       row_number() OVER (PARTITION BY snapshot_ts, game_id ORDER BY viewer_count DESC NULLS LAST, stream_id)::INT
           AS place,
       stream_id, viewer_count
FROM candidates JOIN ranks USING (snapshot_ts, game_id)
QUALIFY place <= CASE WHEN game_rank = 1 THEN 100 WHEN game_rank <= 19 THEN 25 END
