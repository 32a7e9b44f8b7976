SELECT DISTINCT title, genre1, genre2, tag1, tag2, tag3, total_ratings_store,
                revenue_owners, revenue_thirdparty, revenue_reviews
FROM fact_sheet
WHERE tag1 <> 'NULL'
