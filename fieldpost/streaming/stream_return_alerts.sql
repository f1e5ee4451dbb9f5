WITH firsts AS (
    SELECT request_id, changed_at AS returned_at, rep_code, rto_reason, docket_no,
           count(DISTINCT item_code) OVER (PARTITION BY request_id) AS n_items
    FROM status_updates
    WHERE status = 'Return'
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY changed_at, update_id) = 1
)
SELECT *, if(to_addr IS NULL, 'hold', 'send') AS disposition
FROM (
    SELECT *, (SELECT nullif(last(email ORDER BY valid_from, roster_id), '0') FROM staff_roster
               WHERE emp_code = rep_code AND valid_from <= returned_at::DATE) AS to_addr
    FROM firsts
)
