-- The films and series that have a genre id, with the columns that both share.
WITH raw AS (
    SELECT 'movie' AS medium, seq, id, title, original_title, original_language, overview, backdrop_path, poster_path,
           popularity, vote_average, vote_count, release_date, genre_ids, adult, video
    FROM movie_rows
    UNION ALL BY NAME
    SELECT 'series' AS medium, * RENAME (name AS title, original_name AS original_title, first_air_date AS release_date)
    FROM series_rows
), typed AS (
    SELECT *, regexp_extract_all(genre_ids, '[0-9]{1,18}')::BIGINT[] AS ids,
           CASE WHEN release_date SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND release_date >= '0001'
                THEN date_trunc('month', try_cast(release_date AS DATE))::DATE END AS first_of_month
    FROM raw
    WHERE genre_ids SIMILAR TO ' *\[ *[0-9]{1,18} *(, *[0-9]{1,18} *)*\] *'
)
SELECT typed.medium, seq, typed.id,
       nullif(nullif(nullif(
           COLUMNS(['title', 'original_title', 'original_language', 'overview', 'backdrop_path', 'poster_path']),
           ''), 'NA'), 'NaN'),
       CASE WHEN isfinite(popularity) THEN popularity END AS popularity,
       CASE WHEN isfinite(vote_average) THEN vote_average END AS vote_average, vote_count,
       first_of_month AS release_date, year(first_of_month)::INT AS release_year,
       ids[1] AS genre_1, coalesce(ids[2], 0) AS genre_2, g1.name AS genre_name1, g2.name AS genre_name2,
       coalesce(g1.name || ',' || g2.name, g1.name, g2.name) AS genre_accumulated, adult, video
FROM typed
LEFT JOIN media_genres g1 ON g1.medium = typed.medium AND g1.id = ids[1]
LEFT JOIN media_genres g2 ON g2.medium = typed.medium AND g2.id = coalesce(ids[2], 0)
