WITH cells AS (
    SELECT division_code, book_no, unnest(range(1, 18)) AS column_no,
           unnest([affiliate, NULL, rep_hq, rep_name, request_date, request_month, request_id, doctor_code,
                   doctor_alt_code, doctor_name, item_code, sku_name, NULL, status, dispatch_date, delivery_date,
                   rto_reason]) AS cell
    FROM (
        SELECT *, ((row_number() OVER (PARTITION BY division_code ORDER BY row_id) - 1) // 1048575 + 1)::INT AS book_no
        FROM ({{division_detail}})
        WHERE division_code IS NOT NULL
    )
)
SELECT division_code, book_no, n_rows, 'A1:Q' || (n_rows + 1) AS table_range,
       string_agg(width, ',' ORDER BY column_no) AS widths
FROM (
    SELECT division_code, book_no, column_no, count(*) AS n_rows,
           2 + greatest(length(({{sheet_headers}})[column_no]), max(length(cell))) AS width
    FROM cells
    GROUP BY division_code, book_no, column_no
)
GROUP BY division_code, book_no, n_rows
