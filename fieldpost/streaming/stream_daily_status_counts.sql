SELECT changed_at::DATE AS change_day, coalesce(division_code::TEXT, 'none') AS division_key, status,
       count(DISTINCT update_id) AS n_updates, count(DISTINCT request_id) AS n_requests,
       count(DISTINCT update_id) FILTER (logged_at > changed_at + INTERVAL 24 HOURS) AS n_late
FROM status_updates
WHERE status IS NOT NULL
GROUP BY ALL
