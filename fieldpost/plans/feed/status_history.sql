SELECT request_id, item_code, version_no, status, valid_from, lead(valid_from) OVER versions AS valid_to,
       lead(valid_from) OVER versions IS NULL AS is_current, n_updates
FROM ({{status_runs}})
WINDOW versions AS (PARTITION BY request_id, item_code ORDER BY version_no)
