SELECT (line // 1048575 + 1)::INT AS book_no, (line % 1048575 + 2)::INT AS sheet_row, * EXCLUDE (row_id, line)
FROM (
    SELECT *, row_number() OVER (PARTITION BY division_code ORDER BY row_id) - 1 AS line
    FROM ({{division_detail}})
    WHERE division_code IN (SELECT division_code FROM ({{reported_divisions}}))
)
