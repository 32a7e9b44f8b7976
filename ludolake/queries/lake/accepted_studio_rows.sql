-- The corrected studio rows that still have a name, duplicates included.
SELECT seq, array_to_string(list_filter(names, lambda each: each <> ''), ', ') AS developer_name, cell_of
FROM corrected_studio_rows JOIN names_in_cells ON cell = name_cell
WHERE developer_name <> ''
