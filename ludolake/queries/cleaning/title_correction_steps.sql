-- Every distinct name passes through every rule in turn, with the tidying between the two kinds as one more step.
WITH RECURSIVE rules AS (
    SELECT *, row_number() OVER (ORDER BY list_position(['substring', 'tidy', 'like'], kind), rule_no) AS turn
    FROM (
        FROM fix_rules WHERE kind = 'like' OR kind = 'substring' AND pattern <> ''
        UNION ALL BY NAME SELECT 'tidy' AS kind
    )
), walked AS (
    SELECT DISTINCT name AS raw_title, 0::BIGINT AS turn, name AS title_before, name AS title_after
    FROM usage_stats
    WHERE name NOT IN ('', 'NA', 'NaN')
    UNION ALL
    SELECT raw_title, rules.turn, title_after, CASE kind
        WHEN 'substring' THEN regexp_replace(title_after, regexp_escape(pattern), replace(replacement, '\', '\\'), 'gi')
        WHEN 'like' THEN if(title_after LIKE pattern, replacement, title_after)
        ELSE nullif(regexp_replace(
            translate(title_after, '™®', ''), '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g'), '')
    END
    FROM walked JOIN rules ON rules.turn = walked.turn + 1
)
SELECT kind, raw_title, rule_no, title_before, title_after
FROM walked JOIN rules USING (turn)
WHERE kind <> 'tidy' AND title_before <> title_after
