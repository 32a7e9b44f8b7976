SELECT developer_name, sum(revenue_reviews)::DECIMAL(30, 2) AS revenue_reviews
FROM fact_sheet
WHERE developer_type = 'indie' AND revenue_reviews IS NOT NULL
GROUP BY ALL
ORDER BY 2 DESC, 1
LIMIT 5
