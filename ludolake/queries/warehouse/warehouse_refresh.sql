SELECT 'fact_sheet' AS object_name, count(*) AS row_count FROM fact_sheet
UNION ALL SELECT 'consultant_top_title', count(*) FROM consultant_top_title
UNION ALL SELECT 'consultant_line_chart_reviews', count(*) FROM consultant_line_chart_reviews
UNION ALL SELECT 'consultant_line_chart_owners', count(*) FROM consultant_line_chart_owners
UNION ALL SELECT 'consultant_title', count(*) FROM consultant_title
UNION ALL SELECT 'consultant_general_kpi', count(*) FROM consultant_general_kpi
UNION ALL SELECT 'game_artist_genres_by_release', count(*) FROM game_artist_genres_by_release
UNION ALL SELECT 'game_artist_revenue_by_genre', count(*) FROM game_artist_revenue_by_genre
UNION ALL SELECT 'game_artist_revenue_by_tag', count(*) FROM game_artist_revenue_by_tag
UNION ALL SELECT 'game_artist_top_indiedeveloper_revenue', count(*) FROM game_artist_top_indiedeveloper_revenue
UNION ALL SELECT 'game_artist_top_indiedeveloper_rating', count(*) FROM game_artist_top_indiedeveloper_rating
UNION ALL SELECT 'game_artist_revenue_country_genre', count(*) FROM game_artist_revenue_country_genre
UNION ALL SELECT 'sm_developer_country', count(*) FROM sm_developer_country
UNION ALL SELECT 'sm_top_viewed_games', count(*) FROM sm_top_viewed_games
