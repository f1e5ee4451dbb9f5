SELECT rep_code, nullif(first(rep_email ORDER BY row_id), '0') AS to_addr, count(*) AS n_rows
FROM request_lines
WHERE rep_code IS NOT NULL
GROUP BY rep_code
