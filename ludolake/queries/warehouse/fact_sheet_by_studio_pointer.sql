SELECT * EXCLUDE (is_studio_pointer) REPLACE (
    if(is_studio_pointer, country, NULL) AS country,
    if(is_studio_pointer, city, NULL) AS city,
    if(is_studio_pointer, developer_name, NULL) AS developer_name,
    if(is_studio_pointer, developer_type, NULL) AS developer_type)
FROM fact_combinations
