SELECT emp_code, manager_code, count(DISTINCT request_id) AS n_requests,
       count(DISTINCT request_id) FILTER (request_date BETWEEN DATE '2024-11-01' AND DATE '2025-01-31') AS n_recent,
       max(request_date) FILTER (request_date <= DATE '2025-01-31') AS last_request_date,
       CASE WHEN n_requests = 0 THEN 'never' WHEN n_recent = 0 THEN 'idle' ELSE 'active' END AS activity
FROM ({{current_staff}})
LEFT JOIN ({{dated_lines}}) ON rep_code = emp_code AND request_id IS NOT NULL
WHERE emp_role = 'rep'
GROUP BY emp_code, manager_code
