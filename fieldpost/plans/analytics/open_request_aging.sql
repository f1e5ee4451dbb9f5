SELECT division_code, status, count(*) AS n_requests, count(*) FILTER (age <= 7) AS n_to_7,
       count(*) FILTER (age BETWEEN 8 AND 30) AS n_8_to_30, count(*) FILTER (age BETWEEN 31 AND 90) AS n_31_to_90,
       count(*) FILTER (age > 90) AS n_over_90, count(*) - count(age) AS n_undated, max(age)::INT AS max_age_days
FROM (
    SELECT division_code, status, request_id, DATE '2025-01-31' - min(request_date) AS age
    FROM ({{dated_lines}})
    WHERE division_code IS NOT NULL AND request_id IS NOT NULL AND {{is_open}}
    GROUP BY ALL
)
GROUP BY ALL
