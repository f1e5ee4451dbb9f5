SELECT rep_code, 1 AS part_no, n_rows,
       '<table border="1"><tr><th>' || concat_ws('</th><th>',
           'Affiliate', 'Requested Date', 'Request ID', 'Doctor Code', 'SAP Customer Code', 'Doctor Name',
           'Item Code', 'SKU Name', 'Requested Quantity', 'Docket Number', 'Transporter Name', 'Dispatch Date',
           'Delivery Date', 'Request Status', 'Rto Reason') || '</th></tr>' || html || '</table>' AS html
FROM ({{rep_rows}})
