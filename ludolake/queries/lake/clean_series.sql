SELECT * EXCLUDE (medium, adult, video),
       len(list_filter([genre_name1, genre_name2], lambda name: name = 'Action & Adventure')) = 1
           AS action_and_adventure
FROM titles_with_genres
WHERE medium = 'series' AND release_date IS NOT NULL
