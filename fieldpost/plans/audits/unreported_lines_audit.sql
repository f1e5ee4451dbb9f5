SELECT * FROM (
    SELECT 'rep' AS report, row_id, rep_code::TEXT AS group_key, request_id,
           CASE WHEN rep_code IS NULL THEN 'no_key' WHEN to_addr IS NULL THEN 'no_recipient' END AS reason
    FROM request_lines LEFT JOIN ({{rep_recipients}}) USING (rep_code)
    UNION ALL
    SELECT 'area', row_id, area_mgr_code::TEXT, request_id,
           CASE WHEN area_mgr_code IS NULL THEN 'no_key'
                WHEN coalesce(area_mgr_email, '0') = '0' THEN 'no_recipient' END
    FROM request_lines
    UNION ALL
    SELECT 'division', row_id, division_code::TEXT, request_id,
           CASE WHEN division_code IS NULL THEN 'no_key' WHEN n_rows IS NULL THEN 'no_summary' ELSE hold_reason END
    FROM request_lines LEFT JOIN ({{division_routes}}) USING (division_code)
)
WHERE reason IS NOT NULL
