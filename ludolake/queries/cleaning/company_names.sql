WITH cells AS (
    SELECT seq, 'developer' AS role, developer AS cell FROM usage_stats
    UNION ALL SELECT seq, 'publisher', publisher FROM usage_stats
)
SELECT seq, role, generate_subscripts(names, 1)::INT AS pos, unnest(names) AS name
FROM cells JOIN names_in_cells USING (cell)
