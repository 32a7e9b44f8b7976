-- The box plots of viewers, per genre and overall, and of the media's vote counts and popularity.
WITH plotted(chart, series, x) AS (
    SELECT 'genre', genre1, viewer_count::DOUBLE FROM audience_points
    UNION ALL SELECT 'all', '', viewer_count FROM audience_points
    UNION ALL SELECT medium, measure, x FROM media_measures WHERE measure <> 'vote_average'
), boxes AS (
    SELECT chart, series, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min_value,
           quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM plotted
    GROUP BY ALL
), fenced AS (
    SELECT *, x BETWEEN round(q1 - 1.5 * (q3 - q1), 9) AND round(q3 + 1.5 * (q3 - q1), 9) AS inside
    FROM boxes JOIN plotted USING (chart, series)
)
SELECT * EXCLUDE (x, inside), least(min(x) FILTER (inside), max(q1)) AS whisker_low,
       greatest(max(x) FILTER (inside), max(q3)) AS whisker_high, count(*) FILTER (NOT inside) AS outlier_count
FROM fenced
GROUP BY ALL
