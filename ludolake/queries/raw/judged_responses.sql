-- Every landed response with its own outcome, and whether it is the last answer to its request.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS document
    FROM api_responses
), entered AS (
    SELECT *, document -> ('$."' || request_key || '"') AS entry
    FROM parsed
)
SELECT response_id, source, request_key, page, snapshot_ts,
       CASE WHEN source = 'store_details' THEN entry -> 'data' ELSE document END AS document,
       CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'skipped'
            WHEN source = 'store_details'
                THEN if((entry -> 'success')::VARCHAR = 'true' AND json_type(entry, '$.data') = 'OBJECT',
                        'ok', 'failed')
            WHEN source = 'usage_details'
                THEN if(json_type(document, '$.name') = 'VARCHAR' AND (document ->> 'name') <> '', 'ok', 'failed')
            ELSE 'ok'
       END AS outcome,
       response_id = max(response_id) OVER (PARTITION BY source, request_key, page, snapshot_ts) AS is_last
FROM entered
