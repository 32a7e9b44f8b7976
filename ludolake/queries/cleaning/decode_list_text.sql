WITH decoded AS (
    SELECT *,
           CASE WHEN genre_ids SIMILAR TO ' *\[ *([0-9]{1,18} *(, *[0-9]{1,18} *)*)?\] *'
                THEN regexp_extract_all(genre_ids, '[0-9]+')::BIGINT[] END AS ids,
           $$('[^'\\]*'|"[^"\\]*")$$ AS item,
           CASE WHEN regexp_full_match(origin_country, ' *\[ *(' || item || ' *(, *' || item || ' *)*)?\] *')
                THEN list_transform(regexp_extract_all(origin_country, item), lambda each: each[2:-2]) END AS countries
    FROM series_rows
)
SELECT seq, ids AS genre_ids, countries AS origin_country,
       coalesce(decoded.genre_ids NOT IN ('', 'NA', 'NaN') AND ids IS NULL
                OR decoded.origin_country NOT IN ('', 'NA', 'NaN') AND countries IS NULL, false) AS is_malformed
FROM decoded
