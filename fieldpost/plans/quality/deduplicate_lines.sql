SELECT row_id, request_id, item_code, n_copies, last_row_id
FROM (
    SELECT * EXCLUDE (row_id), min(row_id) AS row_id, count(*) AS n_copies, max(row_id) AS last_row_id
    FROM request_lines
    GROUP BY ALL
)
