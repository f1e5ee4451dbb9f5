SELECT report, DATE '2025-01-31' AS as_of, area_mgr_code::TEXT AS group_key, to_addr, cc_addr, sender,
       title || ' 2025-01-31' AS subject, html_head || html_tail AS html_body, attachment_path, n_rows,
       'send' AS disposition
FROM ({{area_recipients}})
JOIN report_templates ON report = 'area'
