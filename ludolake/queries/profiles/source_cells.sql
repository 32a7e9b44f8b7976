-- Every cell of the cleaned sources as text with its type. Each source also gets one row of nulls that is no
-- real row, so that an empty source keeps its columns.
WITH studios AS (SELECT 0::BIGINT AS developer_id, * FROM studio_dimension),
padding AS (SELECT false AS is_row),
stacked AS (
    SELECT 'studio_dimension' AS source, is_row, [typeof(COLUMNS(* EXCLUDE is_row)), COLUMNS(* EXCLUDE is_row)::TEXT]
    FROM (SELECT true AS is_row, * FROM studios UNION ALL BY NAME FROM padding)
    UNION ALL BY NAME
    SELECT 'clean_player_counts' AS source, is_row, [typeof(COLUMNS(* EXCLUDE is_row)), COLUMNS(* EXCLUDE is_row)::TEXT]
    FROM (SELECT true AS is_row, * FROM clean_player_counts UNION ALL BY NAME FROM padding)
    UNION ALL BY NAME
    SELECT 'clean_store_games' AS source, is_row, [typeof(COLUMNS(* EXCLUDE is_row)), COLUMNS(* EXCLUDE is_row)::TEXT]
    FROM (SELECT true AS is_row, * FROM clean_store_games UNION ALL BY NAME FROM padding)
    UNION ALL BY NAME
    SELECT 'clean_game_details' AS source, is_row, [typeof(COLUMNS(* EXCLUDE is_row)), COLUMNS(* EXCLUDE is_row)::TEXT]
    FROM (SELECT true AS is_row, * FROM clean_game_details UNION ALL BY NAME FROM padding)
    UNION ALL BY NAME
    SELECT 'clean_game_usage' AS source, is_row, [typeof(COLUMNS(* EXCLUDE is_row)), COLUMNS(* EXCLUDE is_row)::TEXT]
    FROM (SELECT true AS is_row, * FROM clean_game_usage UNION ALL BY NAME FROM padding)
    UNION ALL BY NAME
    SELECT 'clean_movies' AS source, is_row, [typeof(COLUMNS(* EXCLUDE is_row)), COLUMNS(* EXCLUDE is_row)::TEXT]
    FROM (SELECT true AS is_row, * FROM clean_movies UNION ALL BY NAME FROM padding)
    UNION ALL BY NAME
    SELECT 'clean_series' AS source, is_row, [typeof(COLUMNS(* EXCLUDE is_row)), COLUMNS(* EXCLUDE is_row)::TEXT]
    FROM (SELECT true AS is_row, * FROM clean_series UNION ALL BY NAME FROM padding)
    UNION ALL BY NAME
    SELECT 'clean_streams' AS source, is_row, [typeof(COLUMNS(* EXCLUDE is_row)), COLUMNS(* EXCLUDE is_row)::TEXT]
    FROM (SELECT true AS is_row, * FROM clean_streams UNION ALL BY NAME FROM padding)
)
SELECT source, column_name, is_row, cell[2] AS content,
       CASE cell[1] WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT[]' THEN 'array<bigint>'
                    WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(cell[1]) END AS data_type
FROM stacked UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (source, is_row))))
