-- The games with a revenue and a media verdict; log_revenue is set for those in the log sample.
SELECT app_id, has_successful_media AS success, revenue_reviews::DOUBLE AS revenue,
       revenue_reviews <> 0 AND revenue_reviews < 1236309900 AS is_typical,
       CASE WHEN is_typical AND trunc(revenue) > 0 THEN ln(trunc(revenue)) END AS log_revenue
FROM game_master JOIN media_affinity USING (app_id)
WHERE is_chosen AND revenue_reviews IS NOT NULL
