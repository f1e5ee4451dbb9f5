WITH reached AS (
    SELECT division_code, doctor_code, count(*) OVER (PARTITION BY division_code) AS n_doctors
    FROM request_lines
    WHERE division_code IS NOT NULL AND doctor_code IS NOT NULL
    GROUP BY division_code, doctor_code
)
SELECT a.division_code AS division_a, b.division_code AS division_b, a.n_doctors AS n_doctors_a,
       b.n_doctors AS n_doctors_b, count(*) AS n_shared, count(*) / (a.n_doctors + b.n_doctors - count(*)) AS jaccard
FROM reached a JOIN reached b ON a.doctor_code = b.doctor_code AND a.division_code < b.division_code
GROUP BY 1, 2, 3, 4
