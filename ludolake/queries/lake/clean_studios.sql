-- Without developer_id, which is any number unique to the name.
SELECT developer_name, cell_of['city'] AS city, cell_of['administrative_division'] AS administrative_division,
       cell_of['country'] AS country,
       try_cast(regexp_extract(cell_of['established_since'], '^[0-9]{4}$') AS INT) AS established_since,
       cell_of['notable_games'] AS notable_games, cell_of['notes'] AS notes, cell_of['developer_type'] AS developer_type
FROM accepted_studio_rows
QUALIFY seq = min(seq) OVER (PARTITION BY developer_name)
