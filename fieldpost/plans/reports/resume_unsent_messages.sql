WITH due AS (
    SELECT 'rep' AS report, rep_code AS emp_code, to_addr, n_rows FROM ({{rep_recipients}}) WHERE to_addr IS NOT NULL
    UNION ALL SELECT 'area', area_mgr_code, to_addr, n_rows FROM ({{area_recipients}})
)
SELECT report, emp_code, due.to_addr, n_rows, count(DISTINCT attempt_id) AS n_attempts,
       CASE WHEN count(attempt_id) = 0 THEN 'send'
            WHEN bool_and(outcome IS NOT DISTINCT FROM 'failed') THEN 'retry'
            ELSE 'review' END AS action
FROM due
LEFT JOIN (SELECT * FROM send_log WHERE as_of = DATE '2025-01-31') USING (report, emp_code)
GROUP BY report, emp_code, due.to_addr, n_rows
HAVING count(*) FILTER (outcome = 'sent') = 0
