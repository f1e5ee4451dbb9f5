SELECT row_id, area_mgr_code, shown.* EXCLUDE (row_id, rto_reason), coalesce(shown.rto_reason, '-') AS rto_reason,
       coalesce(docket_no, '-') AS docket_no, coalesce(transporter, '-') AS transporter
FROM ({{division_detail}}) shown
JOIN request_lines USING (row_id)
