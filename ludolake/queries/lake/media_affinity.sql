WITH pairs AS (
    SELECT g.app_id, g.title, 'movie' AS medium, vote_average, vote_count, popularity
    FROM game_master g
    LEFT JOIN clean_movies m USING (release_date, action, adventure, action_and_adventure)
    WHERE g.action OR g.adventure OR g.action_and_adventure
    UNION ALL
    SELECT g.app_id, g.title, 'series', vote_average, vote_count, popularity
    FROM game_master g
    LEFT JOIN clean_series s USING (release_date, action_and_adventure)
    WHERE g.action_and_adventure
), measured AS (
    SELECT app_id, title, medium, avg(vote_average) AS media_vote_average,
           sum(vote_count)::BIGINT AS media_vote_count, sum(popularity) AS media_popularity
    FROM pairs
    GROUP BY ALL
), different AS (
    SELECT * FROM measured
    QUALIFY medium = min(medium) OVER (
        PARTITION BY app_id, round(media_vote_average, 9), media_vote_count, round(media_popularity, 9))
)
SELECT *, coalesce(round(media_vote_average, 9) > 6.55, false) AS has_successful_media,
       row_number() OVER (
           PARTITION BY app_id
           ORDER BY round(media_vote_average, 9) DESC NULLS LAST, media_vote_count DESC NULLS LAST,
                    round(media_popularity, 9) DESC NULLS LAST
       ) = 1 AS is_chosen
FROM different
