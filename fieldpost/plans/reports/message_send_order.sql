SELECT 'rep' AS report, rep_code::TEXT AS group_key, row_number() OVER (ORDER BY rep_code) AS position
FROM ({{rep_recipients}})
UNION ALL
SELECT 'area', area_mgr_code::TEXT, row_number() OVER (ORDER BY area_mgr_code::TEXT) FROM ({{area_recipients}})
UNION ALL
SELECT 'division', division_code::TEXT, row_number() OVER (ORDER BY division_code) FROM ({{reported_divisions}})
