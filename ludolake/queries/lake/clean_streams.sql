SELECT id, user_id, nullif(nullif(nullif(COLUMNS(['user_login', 'user_name']), ''), 'NA'), 'NaN'),
       game_id, nullif(nullif(nullif(COLUMNS(['game_name', 'title']), ''), 'NA'), 'NaN'), viewer_count,
       CASE WHEN started_at SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ' AND started_at >= '0001'
            THEN try_cast(started_at AS TIMESTAMPTZ) END AS started_at,
       nullif(nullif(nullif(language, ''), 'NA'), 'NaN') AS language, is_mature, snapshot_ts
FROM stream_polls
