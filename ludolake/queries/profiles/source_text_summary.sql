WITH counted AS (
    SELECT source, column_name, content, count(content) AS frequency
    FROM source_cells
    WHERE data_type = 'string'
      AND source IN ('studio_dimension', 'clean_store_games', 'clean_game_details', 'clean_game_usage')
    GROUP BY ALL
)
SELECT source, column_name, sum(frequency)::BIGINT AS n, count(content) AS distinct_count,
       first(content ORDER BY frequency DESC, content) AS top_value, nullif(max(frequency), 0) AS top_count
FROM counted
GROUP BY ALL
