WITH now AS (
    SELECT *, (SELECT max(attempted_at) FROM send_log
               WHERE report = 'rep' AND outcome = 'sent' AND emp_code = rep_code) AS last_sent_at
    FROM ({{latest_updates}})
    WHERE rep_code IS NOT NULL
)
SELECT * FROM (
    SELECT request_id, item_code, rep_code,
           (SELECT last(u.status ORDER BY u.changed_at, u.update_id) FROM status_updates u
            WHERE u.request_id = now.request_id AND u.item_code = now.item_code
                  AND u.status IS NOT NULL AND u.logged_at <= now.last_sent_at) AS old_status,
           status AS new_status, changed_at, last_sent_at
    FROM now
)
WHERE old_status IS DISTINCT FROM new_status
