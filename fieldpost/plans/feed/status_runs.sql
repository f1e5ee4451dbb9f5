-- One row per run of consecutive updates of a line with the same status.
WITH steps AS (
    SELECT *, status IS DISTINCT FROM
              lag(status) OVER (PARTITION BY request_id, item_code ORDER BY changed_at, update_id) AS is_change
    FROM (SELECT DISTINCT * FROM status_updates WHERE status IS NOT NULL)
)
SELECT request_id, item_code, version_no, status, min(changed_at) AS valid_from, count(*) AS n_updates,
       first(division_code ORDER BY changed_at, update_id) AS division_code
FROM (
    SELECT *, (count(*) FILTER (is_change)
               OVER (PARTITION BY request_id, item_code ORDER BY changed_at, update_id))::INT AS version_no
    FROM steps
)
GROUP BY request_id, item_code, version_no, status
