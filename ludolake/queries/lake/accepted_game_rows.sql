-- The rows of the three game files that have an id and a title, duplicates included, with their slots and flags.
WITH raw AS (
    SELECT 'usage' AS file, seq, appid AS app_id, name AS raw_title,
           CASE WHEN genre NOT IN ('', 'NA', 'NaN') THEN string_split(genre, ',') END AS genre_pieces,
           [developer] AS developer_cells, [publisher] AS publisher_cells,
           coalesce(publisher NOT IN ('', 'NA', 'NaN'), false) AS has_publisher
    FROM usage_stats
    UNION ALL
    SELECT 'store', seq, try_cast(regexp_extract(regexp_extract(link, '/app/([^/]*)', 1), '^[0-9]{1,18}$') AS BIGINT),
           title, CASE WHEN genres NOT IN ('', 'NA', 'NaN') THEN string_split(genres, ',') END,
           [developer], [publisher], coalesce(publisher NOT IN ('', 'NA', 'NaN'), false)
    FROM store_scrape
    UNION ALL
    SELECT 'details', seq, steam_appid, name, list_transform(genres, lambda genre: genre.description),
           developers, publishers, publishers IS NOT NULL
    FROM store_details
), cells AS (
    SELECT file, seq, true AS develops, unnest(developer_cells) AS cell, generate_subscripts(developer_cells, 1) AS pos
    FROM raw
    UNION ALL
    SELECT file, seq, false, unnest(publisher_cells), generate_subscripts(publisher_cells, 1) FROM raw
), companies AS (
    SELECT file, seq, flatten(list(names ORDER BY pos) FILTER (develops)) AS developer_list,
           flatten(list(names ORDER BY pos) FILTER (NOT develops)) AS publisher_list
    FROM cells JOIN names_in_cells USING (cell)
    GROUP BY ALL
), listed AS (
    SELECT *, list_transform(
               genre_pieces, lambda piece: regexp_replace(piece, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g')
           ) AS genre_list,
           coalesce(list_contains(genre_list[1:2], 'Action'), false) AS has_action,
           coalesce(list_contains(genre_list[1:2], 'Adventure'), false) AS has_adventure
    FROM raw LEFT JOIN companies USING (file, seq)
)
SELECT file, seq, app_id, clean_title, final_title, developer_list, publisher_list, {
    genre1: genre_list[1], genre2: genre_list[2], genre3: genre_list[3],
    developer1: developer_list[1], developer2: developer_list[2], developer3: developer_list[3],
    publisher1: publisher_list[1], publisher2: publisher_list[2], publisher3: publisher_list[3],
    action: has_action AND NOT has_adventure, adventure: has_adventure AND NOT has_action,
    action_and_adventure: has_action AND has_adventure,
    has_another_developer: developer_list[2] IS NOT NULL, has_publisher: has_publisher
} AS slots
FROM listed JOIN corrected_titles USING (raw_title)
WHERE app_id IS NOT NULL AND clean_title IS NOT NULL
