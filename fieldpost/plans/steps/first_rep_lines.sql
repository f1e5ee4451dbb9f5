SELECT rep_code, first(rep_name ORDER BY row_id) AS rep_name, first(rep_email ORDER BY row_id) AS rep_email,
       count(*) AS n_rows
FROM request_lines
WHERE rep_code IS NOT NULL
GROUP BY rep_code
