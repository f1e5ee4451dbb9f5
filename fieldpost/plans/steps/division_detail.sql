SELECT row_id, affiliate, division_code, rep_hq, rep_name, strftime(request_date, '%d-%b-%Y') AS request_date,
       request_month, request_id, doctor_code, doctor_alt_code, doctor_name, item_code, sku_name, quantity, status,
       coalesce(strftime(dispatch_date, '%d-%b-%Y'), '-') AS dispatch_date,
       coalesce(strftime(delivery_date, '%d-%b-%Y'), '-') AS delivery_date, rto_reason
FROM ({{dated_lines}})
