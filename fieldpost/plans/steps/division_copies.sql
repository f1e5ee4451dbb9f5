SELECT division_code, affiliate, n_rows, cc AS cc_addr
FROM ({{reported_divisions}})
LEFT JOIN cc_rules USING (affiliate)
