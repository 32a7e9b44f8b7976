WITH checks(table_name, column_name, rule, checked_rows, violating_rows) AS (
    SELECT 'usage_stats', 'appid', 'not_null', count(*), count(*) - count(appid) FROM usage_stats
    UNION ALL
    SELECT 'store_details', 'steam_appid', 'not_null', count(*), count(*) - count(steam_appid) FROM store_details
    UNION ALL SELECT 'stream_polls', 'id', 'not_null', count(*), count(*) - count(id) FROM stream_polls
    UNION ALL SELECT 'usage_stats', 'appid', 'unique', count(*), count(*) FILTER (copies > 1)
    FROM (SELECT count(appid) OVER (PARTITION BY appid) AS copies FROM usage_stats)
    UNION ALL SELECT 'usage_stats', 'name', 'unique', count(*), count(*) FILTER (copies > 1)
    FROM (SELECT count(name) OVER (PARTITION BY name) AS copies FROM usage_stats)
    UNION ALL SELECT 'store_details', 'steam_appid', 'unique', count(*), count(*) FILTER (copies > 1)
    FROM (SELECT count(steam_appid) OVER (PARTITION BY steam_appid) AS copies FROM store_details)
    UNION ALL SELECT 'store_details', 'name', 'unique', count(*), count(*) FILTER (copies > 1)
    FROM (SELECT count(name) OVER (PARTITION BY name) AS copies FROM store_details)
    UNION ALL SELECT 'store_scrape', 'title', 'unique', count(*), count(*) FILTER (copies > 1)
    FROM (SELECT count(title) OVER (PARTITION BY title) AS copies FROM store_scrape)
    UNION ALL SELECT 'studio_rows', 'developer_name', 'unique', count(*), count(*) FILTER (copies > 1)
    FROM (SELECT count(developer_name) OVER (PARTITION BY developer_name) AS copies FROM studio_rows)
    UNION ALL SELECT 'usage_stats', 'name', 'max_length', count(*), count(*) FILTER (length(name) > 200)
    FROM usage_stats
    UNION ALL SELECT 'store_details', 'detailed_description', 'max_length', count(*),
                     count(*) FILTER (length(detailed_description) > 100000)
    FROM store_details
    UNION ALL
    SELECT 'studio_rows', 'notable_games', 'max_length', count(*), count(*) FILTER (length(notable_games) > 1000)
    FROM studio_rows
    UNION ALL SELECT 'studio_rows', 'notes', 'max_length', count(*), count(*) FILTER (length(notes) > 500)
    FROM studio_rows
    UNION ALL SELECT 'movie_rows', 'overview', 'max_length', count(*), count(*) FILTER (length(overview) > 1000)
    FROM movie_rows
    UNION ALL SELECT 'series_rows', 'overview', 'max_length', count(*), count(*) FILTER (length(overview) > 5000)
    FROM series_rows
    UNION ALL SELECT 'stream_polls', 'title', 'max_length', count(*), count(*) FILTER (length(title) > 500)
    FROM stream_polls
    UNION ALL SELECT 'stream_polls', 'language', 'max_length', count(*), count(*) FILTER (length(language) > 10)
    FROM stream_polls
)
SELECT *, violating_rows = 0 AS passed FROM checks
