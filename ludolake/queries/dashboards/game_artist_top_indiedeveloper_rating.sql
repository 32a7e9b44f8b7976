SELECT developer_name, sum(total_ratings_store)::BIGINT AS total_ratings_store
FROM fact_sheet
WHERE developer_type = 'indie' AND total_ratings_store IS NOT NULL
GROUP BY ALL
ORDER BY 2 DESC, 1
LIMIT 5
