WITH contents(table_name, content) AS (
    SELECT 'studio_rows', to_json(cells) FROM (SELECT * EXCLUDE seq FROM studio_rows) cells
    UNION ALL SELECT 'player_counts', to_json(cells) FROM (SELECT * EXCLUDE seq FROM player_counts) cells
    UNION ALL SELECT 'store_scrape', to_json(cells) FROM (SELECT * EXCLUDE seq FROM store_scrape) cells
    UNION ALL SELECT 'store_details', to_json(cells) FROM (SELECT * EXCLUDE seq FROM store_details) cells
    UNION ALL SELECT 'usage_stats', to_json(cells) FROM (SELECT * EXCLUDE seq FROM usage_stats) cells
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, content) AS copies FROM contents
)
SELECT table_name, count(content) AS row_count, count(DISTINCT content) AS distinct_rows,
       count(*) FILTER (copies > 1) AS rows_with_a_copy
FROM (SELECT unnest(['studio_rows', 'player_counts', 'store_scrape', 'store_details', 'usage_stats']) AS table_name)
LEFT JOIN counted USING (table_name)
GROUP BY table_name
