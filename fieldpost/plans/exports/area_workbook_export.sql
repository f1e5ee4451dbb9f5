SELECT area_mgr_code, (line // 1048575 + 1)::INT AS book_no, (line % 1048575 + 2)::INT AS sheet_row,
       * EXCLUDE (row_id, area_mgr_code, line)
FROM (
    SELECT *, row_number() OVER (PARTITION BY area_mgr_code ORDER BY row_id) - 1 AS line
    FROM ({{area_detail}})
    WHERE area_mgr_code IS NOT NULL AND row_id IN (SELECT row_id FROM request_lines WHERE area_mgr_email <> '0')
)
