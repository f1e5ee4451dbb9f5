WITH months AS (
    SELECT division_code, date_trunc('month', request_date) AS first_day, {{status_measures}}
    FROM ({{dated_lines}})
    WHERE division_code IS NOT NULL
    GROUP BY ALL
)
SELECT m.division_code, coalesce(strftime(m.first_day, '%Y-%m'), 'unknown') AS period,
       m.* EXCLUDE (division_code, first_day), m.n_delivered / nullif(m.n_raised, 0) AS delivered_rate,
       if(m.first_day IS NULL, NULL, m.n_raised - coalesce(earlier.n_raised, 0)) AS raised_change
FROM months m
LEFT JOIN months earlier
    ON earlier.division_code = m.division_code AND earlier.first_day + INTERVAL 1 MONTH = m.first_day
