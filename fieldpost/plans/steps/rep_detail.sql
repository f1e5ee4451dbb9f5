SELECT row_id, rep_code, affiliate, strftime(request_date, '%d-%b-%Y') AS request_date, request_id, doctor_code,
       doctor_alt_code, doctor_name, item_code, sku_name, quantity,
       coalesce(docket_no, '-') AS docket_no, coalesce(transporter, '-') AS transporter,
       coalesce(strftime(dispatch_date, '%d-%b-%Y'), '-') AS dispatch_date,
       coalesce(strftime(delivery_date, '%d-%b-%Y'), '-') AS delivery_date,
       status, coalesce(rto_reason, '-') AS rto_reason, coalesce(invoice_no, '-') AS invoice_no
FROM ({{dated_lines}})
