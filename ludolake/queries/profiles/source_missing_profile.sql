SELECT source, column_name, data_type, count(*) FILTER (is_row) AS row_count,
       count(*) FILTER (is_row AND content IS NULL) AS missing_count
FROM source_cells
GROUP BY ALL
