WITH games AS (
    SELECT * EXCLUDE (release_date, detailed_description), list_transform(
        categories, lambda tag: regexp_replace(tag.description, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g')
    ) AS tags
    FROM surviving_game_rows JOIN store_details USING (seq)
    WHERE file = 'details'
)
SELECT app_id, clean_title AS title, CASE WHEN type NOT IN ('', 'NA', 'NaN') THEN type END AS game_type,
       required_age, is_free, (price_overview.initial * 0.01)::DECIMAL(20, 2) AS initial_price,
       (price_overview.final * 0.01)::DECIMAL(20, 2) AS current_price, price_overview.discount_percent AS discount,
       metacritic.score AS metacritic_score, recommendations.total AS total_nr_recommendations, release_date,
       detailed_description, languages, pc_requirements_minimum, dlc, dlc IS NOT NULL AS has_dlc,
       tags[1] AS tag1, tags[2] AS tag2, tags[3] AS tag3, slots.*
FROM games JOIN release_months USING (seq) JOIN plain_texts USING (seq)
