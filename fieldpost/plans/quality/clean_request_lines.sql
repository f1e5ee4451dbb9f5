SELECT row_id, coalesce(strftime(request_date, '%Y-%m'), 'unknown') AS period,
       request_date, dispatch_date, delivery_date,
       strftime(request_date, '%d-%b-%Y') AS request_text,
       coalesce(strftime(dispatch_date, '%d-%b-%Y'), '-') AS dispatch_text,
       coalesce(strftime(delivery_date, '%d-%b-%Y'), '-') AS delivery_text,
       nullif(rep_email, '0') AS rep_email, nullif(area_mgr_email, '0') AS area_mgr_email,
       nullif(zone_mgr_email, '0') AS zone_mgr_email,
       coalesce(rto_reason, '-') AS rto_reason, coalesce(invoice_no, '-') AS invoice_no,
       coalesce(docket_no, '-') AS docket_no, coalesce(transporter, '-') AS transporter
FROM ({{dated_lines}})
