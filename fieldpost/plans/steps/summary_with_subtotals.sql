SELECT affiliate, division_code, division_name, false AS is_total, COLUMNS('^n_') FROM ({{division_measures}})
UNION ALL BY NAME
SELECT *, true AS is_total FROM ({{affiliate_subtotals}})
