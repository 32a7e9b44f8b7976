-- The feature rows of each of the three studies.
SELECT 'genre' AS study, * FROM pca_feature_rows
WHERE genre1 NOT IN ('Animation & Modeling', 'Audio Production', 'Design & Illustration', 'Utilities', 'Gore',
                     'Massively Multiplayer', 'Free to Play')
UNION ALL
SELECT 'year', * FROM pca_feature_rows
WHERE release_year NOT BETWEEN 1997 AND 2000 AND release_year NOT BETWEEN 2002 AND 2005
UNION ALL
SELECT 'media', * FROM pca_feature_rows WHERE has_successful_media IS NOT NULL
