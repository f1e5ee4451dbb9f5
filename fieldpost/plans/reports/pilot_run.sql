WITH trial_lines AS (
    SELECT 'rep' AS list_name, rep_code AS code, nullif(rep_email, '0') AS address, row_id, request_id
    FROM request_lines WHERE rep_code IN (SELECT emp_code FROM pilot_list WHERE list_name = 'rep')
    UNION ALL
    SELECT 'area', area_mgr_code, area_mgr_email, row_id, request_id FROM request_lines
    WHERE area_mgr_email <> '0' AND area_mgr_code IN (SELECT emp_code FROM pilot_list WHERE list_name = 'area')
    UNION ALL
    SELECT 'zone', area_mgr_code, area_mgr_email, row_id, request_id FROM request_lines
    WHERE area_mgr_email <> '0' AND zone_mgr_code IN (SELECT emp_code FROM pilot_list WHERE list_name = 'zone')
    UNION ALL
    SELECT 'division', division_code, to_addr, row_id, request_id
    FROM request_lines JOIN ({{division_routes}}) USING (division_code)
    WHERE division_code IN (SELECT division_code FROM pilot_list WHERE list_name = 'division')
)
SELECT list_name, code::TEXT AS group_key, first(address ORDER BY row_id) AS to_addr, count(*) AS n_rows,
       count(DISTINCT request_id) AS n_requests
FROM trial_lines
WHERE code IS NOT NULL
GROUP BY list_name, code
