WITH sets(chart, names) AS (VALUES
    ('games', ['revenue_reviews', 'total_ratings', 'positivity', 'revenue_thirdparty', 'owners_estimate']),
    ('games', ['revenue_reviews', 'revenue_owners', 'average_playtime_forever', 'average_playtime_2weeks']),
    ('games', ['revenue_reviews', 'median_playtime_forever', 'current_price', 'initial_price']),
    ('games', ['revenue_reviews', 'metacritic_score', 'total_nr_recommendations', 'media_vote_average']),
    ('games', ['revenue_reviews', 'media_vote_count', 'media_popularity']),
    ('movie', ['popularity', 'vote_average', 'vote_count'])
)
SELECT if(chart = 'movie', 'movies', chart) AS source, a.series AS x_column, b.series AS y_column,
       a.bin AS x_bin, b.bin AS y_bin, count(*) AS row_count
FROM binned_values a JOIN binned_values b USING (chart, row_id) JOIN sets USING (chart)
WHERE a.series < b.series AND list_has_all(names, [a.series, b.series])
GROUP BY ALL
