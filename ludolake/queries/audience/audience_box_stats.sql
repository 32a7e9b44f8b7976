SELECT chart AS scope, series AS genre1, * EXCLUDE (chart, series) FROM box_plots WHERE chart IN ('genre', 'all')
