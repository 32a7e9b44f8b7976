WITH last_runs AS (
    SELECT source, max(snapshot_ts) AS snapshot_ts
    FROM judged_responses
    WHERE is_last AND outcome = 'ok' AND source IN ('movies', 'series')
    GROUP BY source
)
SELECT if(source = 'movies', 'movie', 'series') AS medium, response_id, page, pos, integers['id'] AS id,
       texts[if(source = 'movies', 'title', 'name')] AS title,
       texts[if(source = 'movies', 'original_title', 'original_name')] AS original_title,
       texts['original_language'] AS original_language,
       texts[if(source = 'movies', 'release_date', 'first_air_date')] AS release_date,
       try_cast(record -> 'genre_ids' AS BIGINT[]) AS genre_ids, texts['overview'] AS overview,
       reals['popularity'] AS popularity, reals['vote_average'] AS vote_average, integers['vote_count'] AS vote_count
FROM landed_records JOIN last_runs USING (source, snapshot_ts)
WHERE is_last
