SELECT report, DATE '2025-01-31' AS as_of, rep_code::TEXT AS group_key, to_addr, sender,
       title || ' 2025-01-31' AS subject, html_head || html || html_tail AS html_body, n_rows,
       if(to_addr IS NULL, 'hold', 'send') AS disposition, if(to_addr IS NULL, 'no_recipient', NULL) AS hold_reason
FROM ({{rep_recipients}})
JOIN ({{rep_rows}}) USING (rep_code, n_rows)
JOIN report_templates ON report = 'rep'
