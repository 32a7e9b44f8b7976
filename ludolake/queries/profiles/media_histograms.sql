SELECT chart AS medium, series AS measure, bin, lower_edge, upper_edge, value_count
FROM histogram_bins
WHERE chart IN ('movie', 'series')
