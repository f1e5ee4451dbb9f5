SELECT row_id, coalesce(quantity::TEXT, '-') AS quantity, coalesce(rto_reason, '-') AS rto_reason,
       coalesce(invoice_no, '-') AS invoice_no, coalesce(docket_no, '-') AS docket_no,
       coalesce(transporter, '-') AS transporter
FROM request_lines
