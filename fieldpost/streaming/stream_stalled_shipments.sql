WITH dispatches AS (
    SELECT request_id, item_code, changed_at AS dispatched_at, docket_no, transporter
    FROM status_updates
    WHERE status = 'Dispatched & In Transit'
    QUALIFY row_number() OVER (PARTITION BY request_id, item_code ORDER BY changed_at, update_id) = 1
)
SELECT * FROM (
    SELECT *, (SELECT min(changed_at) FROM status_updates u
               WHERE u.request_id = d.request_id AND u.item_code = d.item_code
                     AND status IN ('Delivered', 'Return') AND changed_at >= dispatched_at) AS closed_at
    FROM dispatches d
)
WHERE dispatched_at + INTERVAL 240 HOURS < (SELECT max(changed_at) FROM status_updates)
      AND (closed_at IS NULL OR closed_at > dispatched_at + INTERVAL 240 HOURS)
