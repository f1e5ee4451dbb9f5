SELECT position, affiliate, division_code, division_name, is_total, n_reps, n_doctors, n_raised
FROM ({{division_summary}})
