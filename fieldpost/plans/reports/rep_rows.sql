SELECT rep_code, count(*) AS n_rows, string_agg({{html_row}}, '' ORDER BY row_id) AS html
FROM (
    SELECT rep_code, row_id,
           [affiliate, request_date, request_id, doctor_code, doctor_alt_code, doctor_name, item_code, sku_name,
            quantity::TEXT, docket_no, transporter, dispatch_date, delivery_date, status, rto_reason] AS cells
    FROM ({{rep_detail}})
    WHERE rep_code IS NOT NULL
)
GROUP BY rep_code
