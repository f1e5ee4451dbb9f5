WITH overdue AS (
    SELECT area_mgr_code, request_id, (DATE '2025-01-31' - min(request_date))::INT AS age_days, count(*) AS n_lines
    FROM ({{dated_lines}})
    WHERE area_mgr_email <> '0' AND request_id IS NOT NULL AND DATE '2025-01-31' - request_date > 14 AND {{is_open}}
    GROUP BY area_mgr_code, request_id
)
SELECT area_mgr_code,
       (row_number() OVER (PARTITION BY area_mgr_code ORDER BY age_days DESC, request_id))::INT AS position,
       to_addr, request_id, age_days, n_lines, count(*) OVER (PARTITION BY area_mgr_code) AS n_overdue
FROM overdue
JOIN ({{area_recipients}}) USING (area_mgr_code)
QUALIFY position <= 10
