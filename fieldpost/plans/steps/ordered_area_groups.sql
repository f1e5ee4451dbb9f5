SELECT 'area' AS report, area_mgr_code::TEXT AS group_key, n_rows,
       row_number() OVER (ORDER BY area_mgr_code::TEXT) AS position
FROM ({{area_recipients}})
