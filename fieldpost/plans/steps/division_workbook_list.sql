SELECT 'Sample Request Raised - Division_' || division_code || if(book_no = 1, '', ' (' || book_no || ')') || '.xlsx'
           AS file_name,
       count(*) AS n_rows
FROM ({{division_workbook_export}})
GROUP BY ALL
