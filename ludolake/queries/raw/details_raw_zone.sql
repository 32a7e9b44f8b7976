SELECT response_id, snapshot_ts, snapshot_ts = max(snapshot_ts) OVER () AS is_latest,
       integers['steam_appid'] AS steam_appid, texts['type'] AS type, texts['name'] AS name,
       try_cast(integers['required_age'] AS INT) AS required_age, flags['is_free'] AS is_free,
       texts['detailed_description'] AS detailed_description, texts['supported_languages'] AS supported_languages,
       try_cast(record -> 'developers' AS VARCHAR[]) AS developers,
       try_cast(record -> 'publishers' AS VARCHAR[]) AS publishers,
       try_cast(record -> 'dlc' AS BIGINT[]) AS dlc,
       try_cast(record -> 'categories' AS STRUCT(id VARCHAR, description VARCHAR)[]) AS categories,
       try_cast(record -> 'genres' AS STRUCT(id VARCHAR, description VARCHAR)[]) AS genres,
       texts['pc_requirements.minimum'] AS pc_requirements_minimum,
       texts['price_overview.currency'] AS price_overview_currency,
       integers['price_overview.initial'] AS price_overview_initial,
       integers['price_overview.final'] AS price_overview_final,
       try_cast(integers['price_overview.discount_percent'] AS INT) AS price_overview_discount_percent,
       try_cast(integers['metacritic.score'] AS INT) AS metacritic_score,
       integers['recommendations.total'] AS recommendations_total,
       flags['release_date.coming_soon'] AS release_date_coming_soon,
       texts['release_date.date'] AS release_date_date
FROM landed_records
WHERE is_last AND source = 'store_details'
