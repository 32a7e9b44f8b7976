SELECT country, genre1, sum(revenue_reviews)::DECIMAL(30, 2) AS revenue_reviews
FROM fact_sheet
WHERE country IS NOT NULL AND genre1 IS NOT NULL
GROUP BY ALL
