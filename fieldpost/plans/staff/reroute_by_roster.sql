WITH staff AS ({{current_staff}})
SELECT row_id, rep_code, area_mgr_code,
       (SELECT last(r.manager_code ORDER BY r.valid_from, r.roster_id) FROM staff_roster r
        WHERE r.emp_code = l.rep_code AND r.valid_from <= l.request_date) AS manager_then,
       rep.manager_code AS manager_now, nullif(manager.email, '0') AS manager_email,
       rep.manager_code IS NOT NULL AND rep.manager_code IS DISTINCT FROM area_mgr_code AS reroute
FROM ({{dated_lines}}) l
LEFT JOIN staff rep ON rep.emp_code = l.rep_code
LEFT JOIN staff manager ON manager.emp_code = rep.manager_code
WHERE rep_code IS NOT NULL
