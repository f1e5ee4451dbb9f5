WITH by_run AS (
    SELECT *, unnest([false, true]) AS as_known
    FROM status_updates JOIN (SELECT DISTINCT as_of FROM send_log) ON changed_at::DATE <= as_of
    WHERE status IS NOT NULL
), states AS (
    SELECT * FROM by_run
    WHERE NOT as_known OR logged_at::DATE <= as_of
    QUALIFY row_number()
        OVER (PARTITION BY as_of, as_known, request_id, item_code ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT as_of, coalesce(division_code::TEXT, 'none') AS division_key, status,
       count(*) FILTER (as_known) AS n_known, count(*) FILTER (NOT as_known) AS n_actual
FROM states
GROUP BY ALL
