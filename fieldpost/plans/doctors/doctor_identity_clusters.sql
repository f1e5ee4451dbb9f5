WITH RECURSIVE aliases AS (
    SELECT DISTINCT doctor_code, doctor_alt_code FROM request_lines
    WHERE doctor_code IS NOT NULL AND doctor_alt_code NOT IN ('', '0')
), reachable(doctor_code, other) AS (
    SELECT DISTINCT doctor_code, doctor_code FROM request_lines WHERE doctor_code IS NOT NULL
    UNION
    SELECT r.doctor_code, b.doctor_code
    FROM reachable r JOIN aliases a ON a.doctor_code = r.other JOIN aliases b USING (doctor_alt_code)
), masters AS (
    SELECT doctor_code, min(other) AS master_code FROM reachable GROUP BY doctor_code
)
SELECT doctor_code, master_code, n_codes, n_requests
FROM masters
JOIN (
    SELECT master_code, count(DISTINCT doctor_code) AS n_codes, count(DISTINCT request_id) AS n_requests
    FROM request_lines JOIN masters USING (doctor_code)
    GROUP BY master_code
) USING (master_code)
