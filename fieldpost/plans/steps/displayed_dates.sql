SELECT row_id, strftime(request_date, '%d-%b-%Y') AS request_date,
       strftime(dispatch_date, '%d-%b-%Y') AS dispatch_date, strftime(delivery_date, '%d-%b-%Y') AS delivery_date
FROM ({{dated_lines}})
