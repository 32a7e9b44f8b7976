SELECT series, bin, lower_edge, upper_edge, value_count FROM histogram_bins WHERE chart = 'ratings'
