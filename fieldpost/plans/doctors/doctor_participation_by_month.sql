WITH visits AS (
    SELECT DISTINCT division_code, doctor_code, date_trunc('month', request_date) AS first_day
    FROM ({{dated_lines}})
    WHERE division_code IS NOT NULL AND doctor_code IS NOT NULL AND request_date IS NOT NULL
), months AS (
    SELECT division_code, strftime(first_day, '%Y-%m') AS period, count(*) AS n_doctors,
           count(*) FILTER (first_day = list_min(active)) AS n_new,
           count(*) FILTER (list_contains(active, first_day - INTERVAL 1 MONTH)) AS n_retained
    FROM (SELECT *, list(first_day) OVER (PARTITION BY division_code, doctor_code) AS active FROM visits)
    GROUP BY ALL
)
SELECT *, n_doctors - n_new - n_retained AS n_reactivated,
       (sum(n_new) OVER (PARTITION BY division_code ORDER BY period))::BIGINT AS n_cumulative
FROM months
