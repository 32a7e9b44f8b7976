-- The unpacked owner estimates that have a title and two numbers, duplicates included.
WITH unpacked AS (
    SELECT seq, list_transform(
        if(contains(title, '"'), string_split(title, '"'), [title, players_estimate, steam_app_id]),
        lambda cell: regexp_replace(replace(cell, ',', ''), '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g')) AS cells
    FROM player_counts
    WHERE title NOT IN ('', 'NA', 'NaN')
)
SELECT seq, try_cast(cells[3] AS BIGINT) AS app_id, cells[1] AS title, try_cast(cells[2] AS BIGINT) AS owners_estimate
FROM unpacked
WHERE cells[1] <> '' AND cells[2] SIMILAR TO '[0-9]{1,18}' AND cells[3] SIMILAR TO '[0-9]{1,18}'
