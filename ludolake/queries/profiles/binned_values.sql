-- Every value of every histogram and scatter plot, with the range of its series and its bin.
WITH game_measures AS (
    SELECT app_id, COLUMNS([
        'total_ratings', 'positivity', 'revenue_thirdparty', 'owners_estimate', 'revenue_owners',
        'average_playtime_forever', 'average_playtime_2weeks', 'median_playtime_forever', 'current_price',
        'initial_price', 'metacritic_score', 'total_nr_recommendations', 'media_vote_average', 'media_vote_count',
        'media_popularity', 'revenue_reviews'])::DOUBLE
    FROM analysis_frame
), charted(chart, series, bins, row_id, x) AS (
    SELECT 'revenue', 'revenue', 50, app_id, revenue FROM media_study_games
    UNION ALL SELECT 'revenue', 'log_all', 50, app_id, log_revenue FROM media_study_games
    UNION ALL SELECT 'revenue', 'log_' || success, 10, app_id, log_revenue FROM media_study_games
    UNION ALL SELECT 'ratings', 'total_ratings', 10, app_id, total_ratings FROM reconcile_review_counts
    UNION ALL
    SELECT 'ratings', 'total_nr_recommendations', 10, app_id, total_nr_recommendations FROM reconcile_review_counts
    UNION ALL SELECT 'ratings', 'positivity', 10, app_id, positivity FROM game_master
    UNION ALL SELECT 'ratings', 'metacritic_score', 10, app_id, metacritic_score FROM game_master
    UNION ALL SELECT medium, measure, 10, seq, x FROM media_measures
    UNION ALL
    SELECT 'games', measure, 10, app_id, x FROM game_measures UNPIVOT (x FOR measure IN (COLUMNS(* EXCLUDE (app_id))))
), ranged AS (
    SELECT *, if(min(x) OVER series_rows = max(x) OVER series_rows, 0.5, 0) AS margin,
           min(x) OVER series_rows - margin AS low, max(x) OVER series_rows + margin AS high
    FROM charted
    WHERE x IS NOT NULL
    WINDOW series_rows AS (PARTITION BY chart, series)
)
SELECT *, least(floor(round(bins * (x - low) / (high - low), 9)) + 1, bins)::INT AS bin FROM ranged
