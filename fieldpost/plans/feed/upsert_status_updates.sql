WITH winners AS (
    SELECT *, max(changed_at::DATE) FILTER (status = 'Dispatched & In Transit') OVER line AS dispatch_date,
           max(changed_at::DATE) FILTER (status = 'Delivered') OVER line AS delivery_date
    FROM status_updates
    WHERE status IS NOT NULL AND changed_at >= TIMESTAMP '2025-01-25'
    WINDOW line AS (PARTITION BY request_id, item_code)
    QUALIFY row_number() OVER (line ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT row_id, request_id, item_code,
       if(row_id IS NULL, w.rep_code, m.rep_code) AS rep_code,
       if(row_id IS NULL, w.division_code, m.division_code) AS division_code,
       coalesce(w.status, m.status) AS status, if(update_id IS NULL, m.rto_reason, w.rto_reason) AS rto_reason,
       coalesce(w.docket_no, m.docket_no) AS docket_no, coalesce(w.transporter, m.transporter) AS transporter,
       coalesce(w.dispatch_date, m.dispatch_date) AS dispatch_date,
       coalesce(w.delivery_date, m.delivery_date) AS delivery_date,
       CASE WHEN row_id IS NULL THEN 'inserted' WHEN update_id IS NULL THEN 'unchanged' ELSE 'updated' END AS action
FROM ({{dated_lines}}) m
FULL JOIN winners w USING (request_id, item_code)
