WITH summaries AS (
    SELECT division_code, string_agg({{html_row}}, '' ORDER BY affiliate, division_name) AS html
    FROM (
        SELECT *, [affiliate, division_code::TEXT, division_name]
                  || [n_reps, n_doctors, n_raised, n_dispatched, n_pending, n_in_transit, n_out_of_stock, n_delivered,
                      n_returned, n_bad_address, n_unreachable, n_refused]::TEXT[] AS cells
        FROM ({{division_measures}})
    )
    GROUP BY division_code
)
SELECT report, DATE '2025-01-31' AS as_of, division_code::TEXT AS group_key, to_addr, cc AS cc_addr, bcc AS bcc_addr,
       sender, name || ': ' || title || ' 2025-01-31' AS subject, html_head || html || html_tail AS html_body,
       'MARKETING_files_2025-01-31/Sample Request Raised - ' || regexp_replace(name, '[^A-Za-z0-9 -]', '_', 'g')
           || '_' || division_code || '.xlsx' AS attachment_path,
       n_rows, if(hold_reason IS NULL, 'draft', 'hold') AS disposition, hold_reason
FROM (SELECT *, coalesce(directory_name, division_code::TEXT) AS name FROM ({{division_routes}}))
JOIN summaries USING (division_code)
LEFT JOIN cc_rules USING (affiliate)
JOIN report_templates ON report = 'division'
