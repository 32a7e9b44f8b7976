SELECT title, release_date, developer_type, avg(revenue_owners) AS revenue_owners,
       avg(average_playtime_forever) AS playtime
FROM fact_sheet f
GROUP BY ALL
HAVING count(f.revenue_owners) > 0 AND count(average_playtime_forever) > 0
