-- Without developer_id, which is any number unique to the name.
WITH named AS (
    SELECT developer_name, min(app_id) AS first_app_id
    FROM (SELECT app_id, unnest([developer1, developer2, developer3]) AS developer_name FROM game_master)
    GROUP BY developer_name
), studios AS (
    SELECT *, true AS is_listed FROM clean_studios
    UNION ALL BY NAME
    SELECT developer_name, false AS is_listed
    FROM named ANTI JOIN clean_studios USING (developer_name)
    WHERE developer_name NOT IN ('', 'NaN')
)
SELECT * FROM studios LEFT JOIN named USING (developer_name)
