SELECT title, avg(revenue_owners) AS revenue_owners, avg(revenue_thirdparty) AS revenue_thirdparty,
       avg(revenue_reviews) AS revenue_reviews, avg(average_playtime_forever) AS playtime,
       avg(positivity_store) AS positivity_store, avg(viewer_count) AS viewer_count
FROM fact_sheet f
GROUP BY title
HAVING count(f.revenue_reviews) > 0
