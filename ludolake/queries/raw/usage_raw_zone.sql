SELECT response_id, snapshot_ts, snapshot_ts = max(snapshot_ts) OVER () AS is_latest,
       integers['appid'] AS appid, texts['name'] AS name, texts['developer'] AS developer,
       texts['publisher'] AS publisher, reals['score_rank'] AS score_rank, integers['positive'] AS positive,
       integers['negative'] AS negative, try_cast(integers['userscore'] AS INT) AS userscore,
       texts['owners'] AS owners,
       try_cast(integers['average_forever'] AS INT) AS average_forever,
       try_cast(integers['average_2weeks'] AS INT) AS average_2weeks,
       try_cast(integers['median_forever'] AS INT) AS median_forever,
       try_cast(integers['median_2weeks'] AS INT) AS median_2weeks,
       integers['price'] AS price, integers['initialprice'] AS initialprice,
       try_cast(integers['discount'] AS INT) AS discount, try_cast(integers['ccu'] AS INT) AS ccu,
       texts['languages'] AS languages, texts['genre'] AS genre
FROM landed_records
WHERE is_last AND source = 'usage_details'
