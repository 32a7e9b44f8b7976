WITH cells AS (
    SELECT study, feature, app_id, x, median(x) OVER (PARTITION BY study, feature) AS middle
    FROM (SELECT * FROM (VALUES ('genre'), ('year'), ('media')) studies(study) LEFT JOIN pca_study_rows USING (study))
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (study, app_id, genre1, has_successful_media))))
    WHERE NOT (study = 'year' AND feature = 'release_year')
)
SELECT study, feature, count(app_id) AS row_count, count(app_id) - count(x) AS missing_count, max(middle) AS median,
       avg(coalesce(x, middle)) AS mean, stddev_pop(coalesce(x, middle)) AS stddev, count(x) > 0 AS kept
FROM cells
GROUP BY ALL
