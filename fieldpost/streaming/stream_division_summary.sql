SELECT division_code, count(DISTINCT rep_code) AS n_reps, count(DISTINCT request_id) AS n_raised, {{class_measures}}
FROM ({{latest_updates}})
WHERE division_code IS NOT NULL
GROUP BY division_code
