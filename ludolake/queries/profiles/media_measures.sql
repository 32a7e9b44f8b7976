-- One row per film or series and each of its three measures that is not null.
SELECT *
FROM (
    SELECT 'movie' AS medium, seq, vote_average, vote_count::DOUBLE AS vote_count, popularity FROM clean_movies
    UNION ALL SELECT 'series', seq, vote_average, vote_count, popularity FROM clean_series
) UNPIVOT (x FOR measure IN (vote_average, vote_count, popularity))
