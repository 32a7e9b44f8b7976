SELECT * EXCLUDE (medium, has_action, has_adventure), has_action AND NOT has_adventure AS action,
       has_adventure AND NOT has_action AS adventure, has_action AND has_adventure AS action_and_adventure
FROM (
    SELECT *, coalesce('Action' IN (genre_name1, genre_name2), false) AS has_action,
           coalesce('Adventure' IN (genre_name1, genre_name2), false) AS has_adventure
    FROM titles_with_genres
    WHERE medium = 'movie'
)
