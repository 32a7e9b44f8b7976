SELECT seq, clean_title, final_title
FROM usage_stats LEFT JOIN corrected_titles ON raw_title = name
