SELECT area_mgr_code, book_no, column_no::INT AS column_no, header,
       (2 + greatest(length(header), max(length(cell))))::INT AS width,
       count(*) AS n_rows, 'A1:S' || (count(*) + 1) AS table_range
FROM (
    SELECT area_mgr_code, book_no, unnest(range(1, 20)) AS column_no, unnest({{sheet_headers}}) AS header,
           unnest([affiliate, NULL, rep_hq, rep_name, request_date, request_month, request_id, doctor_code,
                   doctor_alt_code, doctor_name, item_code, sku_name, NULL, status, dispatch_date, delivery_date,
                   rto_reason, docket_no, transporter]) AS cell
    FROM ({{area_workbook_export}})
) cells
GROUP BY area_mgr_code, book_no, cells.column_no, header
