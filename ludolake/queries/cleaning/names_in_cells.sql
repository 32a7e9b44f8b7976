-- The company names in every distinct developer or publisher cell of the game files, and in every studio name.
WITH cells AS (
    SELECT unnest([developer, publisher]) AS cell FROM usage_stats
    UNION SELECT unnest([developer, publisher]) FROM store_scrape
    UNION SELECT unnest(list_concat(developers, publishers)) FROM store_details
    UNION SELECT name_cell FROM corrected_studio_rows
), pieces AS (
    SELECT cell, string_split(translate(cell, '™®"', ''), ',') AS all_pieces
    FROM cells
    WHERE cell NOT IN ('', 'NA', 'NaN')
), worded AS (
    SELECT cell, generate_subscripts(all_pieces, 1) AS piece_no,
           regexp_extract_all(unnest(all_pieces), '[^\s\v\x85\p{Z}]+') AS words
    FROM pieces
), filtered AS (
    SELECT *, list_filter(words, lambda word: strlen(word) > length(word) OR lower(word) NOT IN (
        'ltd', 'ltd.', 'llc', 'llc.', 'gmbh', 'co.', 'inc', 'inc.', 's.a.', 'sa', 's.l.', 'a/s', 's.r.l.', 'srl', 'gbr',
        '(mac)', '(linux)', '(mac/linux)')) AS kept
    FROM worded
)
SELECT cell, list(coalesce(array_to_string(kept, ' '), '') ORDER BY piece_no) AS names
FROM filtered
WHERE len(kept) > 0 OR len(words) = 0
GROUP BY cell
