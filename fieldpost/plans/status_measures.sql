count(DISTINCT rep_code) AS n_reps,
count(DISTINCT doctor_code) AS n_doctors,
count(DISTINCT request_id) AS n_raised,
{{class_measures}}
