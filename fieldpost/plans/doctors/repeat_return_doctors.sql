SELECT doctor_code, doctor_name, rep_code, n_requests, n_returned, n_bad_address, n_unreachable, n_refused, n_open
FROM (
    SELECT doctor_code, last(doctor_name ORDER BY row_id) FILTER (status = 'Return') AS doctor_name,
           last(rep_code ORDER BY row_id) FILTER (status = 'Return') AS rep_code,
           count(DISTINCT request_id) AS n_requests, count(DISTINCT request_id) FILTER ({{is_open}}) AS n_open,
           {{class_measures}}
    FROM request_lines
    WHERE doctor_code IS NOT NULL AND request_id IS NOT NULL
    GROUP BY doctor_code
)
WHERE n_returned >= 2
