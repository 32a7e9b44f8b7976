WITH counted AS (
    SELECT source, column_name, content, count(*) AS row_count FROM source_cells WHERE content IS NOT NULL GROUP BY ALL
), shown(source, column_name, first_place, last_place) AS (VALUES
    ('studio_dimension', 'country', 1, 10), ('studio_dimension', 'city', 1, 10), ('clean_store_games', 'genres', 1, 10),
    ('clean_store_games', 'publishers', 2, 11), ('clean_store_games', 'developers', 2, 11),
    ('clean_game_details', 'languages', 2, 11), ('clean_game_details', 'pc_requirements_minimum', 2, 11),
    ('clean_movies', 'genre_name1', 1, NULL), ('clean_game_details', 'has_dlc', 1, NULL)
)
SELECT source, column_name,
       row_number() OVER (PARTITION BY source, column_name ORDER BY row_count DESC, content)::INT AS place,
       content AS value, row_count
FROM counted JOIN shown USING (source, column_name)
QUALIFY place BETWEEN first_place AND coalesce(last_place, place)
