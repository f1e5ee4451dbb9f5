SELECT row_id, request_date, dispatch_date, delivery_date FROM ({{dated_lines}})
