WITH counts(table_name, rows_read, accepted, rows_written) AS (VALUES
    ('clean_studios', (SELECT count(*) FROM studio_rows),
        (SELECT count(*) FROM accepted_studio_rows), (SELECT count(*) FROM clean_studios)),
    ('clean_player_counts', (SELECT count(*) FROM player_counts),
        (SELECT count(*) FROM accepted_player_counts), (SELECT count(*) FROM clean_player_counts)),
    ('clean_store_games', (SELECT count(*) FROM store_scrape),
        (SELECT count(*) FROM accepted_game_rows WHERE file = 'store'), (SELECT count(*) FROM clean_store_games)),
    ('clean_game_details', (SELECT count(*) FROM store_details),
        (SELECT count(*) FROM accepted_game_rows WHERE file = 'details'), (SELECT count(*) FROM clean_game_details)),
    ('clean_game_usage', (SELECT count(*) FROM usage_stats),
        (SELECT count(*) FROM accepted_game_rows WHERE file = 'usage'), (SELECT count(*) FROM clean_game_usage)),
    ('game_master', NULL, NULL, (SELECT count(*) FROM game_master)),
    ('studio_dimension', NULL, NULL, (SELECT count(*) FROM studio_dimension)),
    ('studio_bridge', NULL, NULL, (SELECT count(*) FROM studio_bridge))
)
SELECT table_name, rows_read, rows_read - accepted AS rows_rejected, accepted - rows_written AS rows_duplicate,
       rows_written
FROM counts
