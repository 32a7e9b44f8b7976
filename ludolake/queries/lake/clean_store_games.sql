WITH games AS (
    SELECT *, try_cast(trunc(tot_ratings) AS BIGINT) AS total_ratings,
           CASE WHEN franchise NOT IN ('', 'NA', 'NaN') THEN list_transform(
               string_split(franchise, ','),
               lambda piece: regexp_replace(piece, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g')
           ) END AS franchises
    FROM surviving_game_rows JOIN store_scrape USING (seq)
    WHERE file = 'store'
)
SELECT app_id, final_title AS title, link,
       CASE WHEN link_gamestat NOT IN ('', 'NA', 'NaN') THEN link_gamestat END AS link_gamestat,
       CASE WHEN genres NOT IN ('', 'NA', 'NaN') THEN genres END AS genres,
       array_to_string(developer_list, ', ') AS developers, array_to_string(publisher_list, ', ') AS publishers,
       total_ratings, try_cast(total_ratings::HUGEINT * 50 AS BIGINT) AS estimated_units,
       CASE WHEN isfinite(pos_ratings_perc) THEN pos_ratings_perc END AS positivity,
       try_cast(revenue::VARCHAR AS DECIMAL(20, 2)) AS revenue_thirdparty,
       franchises[1] AS franchise1, franchises[2] AS franchise2, franchises[3] AS franchise3, slots.*
FROM games
