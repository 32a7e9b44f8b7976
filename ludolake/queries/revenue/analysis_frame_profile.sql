WITH counted AS (
    SELECT count(*) AS row_count, {kind: typeof(any_value(COLUMNS(*))), present: count(COLUMNS(*))} FROM analysis_frame
)
SELECT column_name,
       CASE found.kind WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(found.kind) END AS data_type,
       row_count, row_count - found.present AS missing_count
FROM counted UNPIVOT (found FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
