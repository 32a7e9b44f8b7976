-- The store file is made unique by title and then by id; the other two the other way around.
SELECT *
FROM (
    SELECT * FROM accepted_game_rows
    QUALIFY seq = min(seq) OVER (PARTITION BY file, if(file = 'store', clean_title, app_id::VARCHAR))
)
QUALIFY seq = min(seq) OVER (PARTITION BY file, if(file = 'store', app_id::VARCHAR, clean_title))
