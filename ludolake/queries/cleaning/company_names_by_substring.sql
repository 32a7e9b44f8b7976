WITH cells AS (
    SELECT seq, 'developer' AS role, developer AS cell FROM usage_stats
    UNION ALL SELECT seq, 'publisher', publisher FROM usage_stats
), cut AS (
    SELECT seq, role, string_split(list_reduce(
        [cell, ',Ltd.', ', Ltd.', 'Ltd.', 'Ltd', ', LLC,', ', LLC', ',LLC', 'LLC', 'LLC.', 'GmbH', ',Co.', 'Co.',
         ',Inc', ',Inc.', ', Inc.', ', Inc', 'Inc.,', 'Inc.', 'S.A.', 'SA', 'S.L.', 'A/S', 'S.r.l.', 'SRL', 'GbR',
         '™', '®', '"'],
        lambda rest, spelling: regexp_replace(rest, regexp_escape(spelling), '', 'gi')), ',') AS pieces
    FROM cells
    WHERE cell NOT IN ('', 'NA', 'NaN')
)
SELECT seq, role, generate_subscripts(pieces, 1)::INT AS pos,
       regexp_replace(unnest(pieces), '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g') AS name
FROM cut
