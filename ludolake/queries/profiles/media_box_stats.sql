SELECT chart AS medium, series AS measure, * EXCLUDE (chart, series) FROM box_plots WHERE chart IN ('movie', 'series')
