SELECT developer_name, title, city, country, release_date, revenue_reviews, genre1
FROM fact_sheet
WHERE COLUMNS(['city', 'country', 'release_date', 'revenue_reviews', 'genre1']) IS NOT NULL
