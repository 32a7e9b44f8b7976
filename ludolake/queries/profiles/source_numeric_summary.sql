WITH numbers AS (
    SELECT source, column_name, try_cast(content AS DOUBLE) AS x
    FROM source_cells
    WHERE source <> 'clean_streams' AND data_type IN ('int', 'bigint', 'double', 'decimal(20,2)')
      AND column_name NOT IN ('seq', 'id', 'app_id', 'first_app_id', 'developer_id', 'genre_1', 'genre_2')
)
SELECT source, column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM numbers
GROUP BY ALL
