WITH staged AS (
    SELECT stage, if(success, NULL, revenue) AS without_success, if(success, revenue, NULL) AS with_success
    FROM (VALUES ('all'), ('trimmed')) stages(stage)
    LEFT JOIN media_study_games ON stage = 'all' OR is_typical
)
SELECT stage, count(without_success) AS n_false, count(with_success) AS n_true,
       avg(without_success) AS mean_false, avg(with_success) AS mean_true,
       stddev_samp(without_success) AS stddev_false, stddev_samp(with_success) AS stddev_true,
       median(without_success) AS median_false, median(with_success) AS median_true,
       round_even(mean_true - mean_false, 0) AS mean_difference,
       round_even(median_true - median_false, 0) AS median_difference
FROM staged
GROUP BY stage
