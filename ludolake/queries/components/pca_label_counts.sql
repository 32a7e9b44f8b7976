WITH labelled AS (
    SELECT app_id, unnest(['genre', 'year', 'media']) AS study,
           unnest([genre1, release_year::INT::VARCHAR, has_successful_media::VARCHAR]) AS label
    FROM pca_feature_rows
), studied AS (
    SELECT DISTINCT study, app_id, true AS is_studied FROM pca_study_rows
)
SELECT study, label, is_studied IS NULL AS is_excluded, count(DISTINCT app_id) AS game_count, count(*) AS row_count
FROM labelled LEFT JOIN studied USING (study, app_id)
WHERE label IS NOT NULL
GROUP BY ALL
