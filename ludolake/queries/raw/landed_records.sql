-- One row per record in a successful response. The maps give each field, by its path, as each type that it fits.
WITH listed AS (
    SELECT *, CASE source
        WHEN 'usage_index' THEN json_extract(document, '$.*')
        WHEN 'app_list' THEN json_extract(document, '$.applist.apps[*]')
        WHEN 'movies' THEN json_extract(document, '$.results[*]')
        WHEN 'series' THEN json_extract(document, '$.results[*]')
        WHEN 'streams' THEN json_extract(document, '$.data[*]')
        WHEN 'top_games' THEN json_extract(document, '$.data[*]')
        ELSE [document] END AS items
    FROM judged_responses
    WHERE outcome = 'ok'
), records AS (
    SELECT source, response_id, page, snapshot_ts, is_last,
           unnest(items) AS record, generate_subscripts(items, 1)::INT AS pos
    FROM listed
), leaves AS (
    SELECT response_id, pos, substr(leaf.fullkey, 3) AS path, leaf.type AS kind, leaf.value ->> '$' AS content
    FROM records, json_tree(record) AS leaf
), typed AS (
    SELECT response_id, pos,
           map(list(path), list(CASE WHEN kind = 'VARCHAR' THEN nullif(content, '') END)) AS texts,
           map(list(path), list(CASE WHEN kind = 'BOOLEAN' THEN content = 'true' END)) AS flags,
           map(list(path), list(CASE WHEN kind = 'BIGINT' OR content SIMILAR TO '[0-9]+'
                                     THEN try_cast(content AS BIGINT) END)) AS integers,
           map(list(path), list(CASE WHEN kind IN ('BIGINT', 'DOUBLE') OR content SIMILAR TO '[0-9]+'
                                     THEN try_cast(content AS DOUBLE) END)) AS reals
    FROM leaves
    GROUP BY ALL
)
SELECT * FROM records LEFT JOIN typed USING (response_id, pos)
