SELECT division_code, affiliate, n_rows, first(directory_name ORDER BY row_id) AS directory_name,
       string_agg(email, '; ' ORDER BY row_id) AS to_addr,
       CASE WHEN count(row_id) = 0 THEN 'not_in_directory' WHEN count(email) = 0 THEN 'no_recipient' END AS hold_reason
FROM ({{reported_divisions}})
LEFT JOIN division_directory USING (division_code)
GROUP BY ALL
