WITH added_up AS ({{affiliate_subtotals}}),
     counted AS (SELECT affiliate, {{status_measures}} FROM request_lines GROUP BY affiliate)
SELECT affiliate, measure, reported, actual, reported - actual AS excess
FROM (UNPIVOT added_up ON COLUMNS('^n_') INTO NAME measure VALUE reported)
JOIN (UNPIVOT counted ON COLUMNS('^n_') INTO NAME measure VALUE actual) USING (affiliate, measure)
