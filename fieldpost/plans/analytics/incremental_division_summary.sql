SELECT load_no::INT AS load_no, division_code, {{status_measures}}
FROM ({{dated_lines}})
JOIN range(1, 14) loads(load_no)
    ON load_no >= if(request_date BETWEEN DATE '2024-02-01' AND DATE '2025-01-31',
                     date_diff('month', DATE '2024-01-01', request_date), 13)
WHERE division_code IS NOT NULL
GROUP BY ALL
