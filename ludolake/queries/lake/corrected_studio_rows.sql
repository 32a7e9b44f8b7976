-- Each studio row's cells by column name after the corrections, and its name without footnotes or remarks.
WITH cells AS (
    SELECT * FROM studio_rows UNPIVOT (content FOR column_name IN (COLUMNS(* EXCLUDE (seq))))
    WHERE content NOT IN ('', 'NA', 'NaN')
), fixes AS (
    SELECT pattern AS content, arg_min(replacement, rule_no) AS replacement
    FROM fix_rules
    WHERE kind = 'cell'
    GROUP BY pattern
)
SELECT seq, map(list(column_name), list(coalesce(replacement, content))) AS cell_of,
       regexp_extract(cell_of['developer_name'], '^[^\[(]*') AS name_cell
FROM cells LEFT JOIN fixes USING (content)
GROUP BY seq
