SELECT title, release_date, developer_type, avg(revenue_reviews) AS revenue_reviews,
       avg(average_playtime_forever) AS playtime
FROM fact_sheet f
GROUP BY ALL
HAVING count(f.revenue_reviews) > 0 AND count(average_playtime_forever) > 0
