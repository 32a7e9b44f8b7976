SELECT DISTINCT title, genre1, genre2, revenue_owners, revenue_thirdparty, revenue_reviews
FROM fact_sheet
WHERE genre1 <> 'NULL'
