SELECT source, snapshot_ts, count(*) AS responses,
       count(*) FILTER (is_last) AS requests,
       count(*) FILTER (is_last AND outcome = 'ok') AS ok,
       count(*) FILTER (is_last AND outcome = 'failed') AS failed,
       count(*) FILTER (is_last AND outcome = 'skipped') AS skipped
FROM judged_responses
GROUP BY ALL
