-- Every distinct name of the three game files after the substring rules, and after the wildcard rules as well.
WITH names AS (
    SELECT name AS raw_title FROM usage_stats UNION SELECT name FROM store_details UNION SELECT title FROM store_scrape
), rules AS (
    SELECT coalesce(list([pattern, replacement] ORDER BY rule_no) FILTER (kind = 'substring' AND pattern <> ''), [])
               AS rewrites,
           coalesce(list([pattern, replacement] ORDER BY rule_no) FILTER (kind = 'like'), []) AS overrides
    FROM fix_rules
), rewritten AS (
    SELECT raw_title, overrides, list_reduce(
        list_prepend([raw_title], rewrites),
        lambda state, rule: [regexp_replace(state[1], regexp_escape(rule[1]), replace(rule[2], '\', '\\'), 'gi')]
    )[1] AS rewritten_title
    FROM names, rules
    WHERE raw_title NOT IN ('NA', 'NaN')
), trimmed AS (
    SELECT *, nullif(regexp_replace(
        translate(rewritten_title, '™®', ''), '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g'), '') AS clean_title
    FROM rewritten
)
SELECT raw_title, clean_title, list_reduce(
    list_prepend([clean_title], overrides), lambda state, rule: [if(state[1] LIKE rule[1], rule[2], state[1])]
)[1] AS final_title
FROM trimmed
