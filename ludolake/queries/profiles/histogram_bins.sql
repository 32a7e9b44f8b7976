-- Every bin of every histogram, empty ones included.
WITH grid AS (
    SELECT *, unnest(generate_series(1, bins))::INT AS bin
    FROM (SELECT DISTINCT chart, series, bins, low, high FROM binned_values)
)
SELECT chart, series, bin, low + (high - low) * (bin - 1) / bins AS lower_edge,
       low + (high - low) * bin / bins AS upper_edge, count(x) AS value_count
FROM grid LEFT JOIN binned_values USING (chart, series, bins, low, high, bin)
GROUP BY ALL
