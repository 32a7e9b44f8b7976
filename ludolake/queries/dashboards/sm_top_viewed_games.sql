SELECT title, user_name, language, sum(viewer_count)::BIGINT AS viewer_count
FROM fact_sheet
WHERE viewer_count IS NOT NULL
GROUP BY ALL
