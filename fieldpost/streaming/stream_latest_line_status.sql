SELECT request_id, item_code, update_id, changed_at, status, rto_reason, rep_code, division_code,
       parcel.docket_no, parcel.transporter
FROM ({{latest_updates}})
JOIN (
    SELECT request_id, item_code,
           last(docket_no ORDER BY changed_at, update_id) FILTER (docket_no IS NOT NULL) AS docket_no,
           last(transporter ORDER BY changed_at, update_id) FILTER (transporter IS NOT NULL) AS transporter
    FROM status_updates
    WHERE status IS NOT NULL
    GROUP BY request_id, item_code
) parcel USING (request_id, item_code)
