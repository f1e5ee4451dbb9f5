SELECT affiliate, division_code, division_name, count(DISTINCT rep_code) AS n_reps,
       count(DISTINCT doctor_code) AS n_doctors, count(DISTINCT request_id) AS n_raised
FROM request_lines
WHERE affiliate IS NOT NULL AND division_code IS NOT NULL AND division_name IS NOT NULL
GROUP BY ALL
