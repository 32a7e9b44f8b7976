WITH texts AS (
    SELECT seq, steam_appid,
           lower(regexp_replace(release_date.date, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g')) AS written,
           regexp_extract(written, '^([0-9]{4}) *年 *([0-9]{1,2}) *月', ['y', 'm']) AS numbered
    FROM store_details
), parts AS (
    SELECT seq, steam_appid,
           try_cast(if(numbered.y <> '', numbered.y, regexp_extract(written, '[0-9]{4}$')) AS INT) AS y,
           if(numbered.y <> '', try_cast(numbered.m AS INT), list_position(list_transform(
               ['jan|янв', 'feb|фев', 'mar|мар', 'apr|апр', 'may|мая|mai', 'jun|июн',
                'jul|июл', 'aug|авг', 'sep|сен', 'oct|окт', 'nov|ноя', 'dec|дек'],
               lambda marker: regexp_matches(written, marker)), true)) AS m
    FROM texts
), dated AS (
    SELECT seq, CASE WHEN y >= 1000 AND m BETWEEN 1 AND 12 AND NOT EXISTS (
        SELECT 1 FROM fix_rules WHERE kind = 'blank_date' AND pattern = steam_appid::VARCHAR
    ) THEN make_date(y, m, 1) END AS release_date
    FROM parts
)
SELECT *, year(release_date)::INT AS release_year, month(release_date)::INT AS release_month FROM dated
