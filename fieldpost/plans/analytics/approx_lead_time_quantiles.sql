WITH durations AS (
    SELECT division_key, unnest(['handling', 'transit', 'total']) AS stage,
           unnest([dispatch_date - request_date, delivery_date - dispatch_date, delivery_date - request_date]) AS days
    FROM (SELECT *, unnest([coalesce(division_code::TEXT, 'none'), 'all']) AS division_key FROM ({{dated_lines}}))
)
SELECT division_key, stage, n_lines, sorted[(50 * n_lines + 99) // 100] AS p50_days,
       sorted[(90 * n_lines + 99) // 100] AS p90_days, sorted[(99 * n_lines + 99) // 100] AS p99_days
FROM (
    SELECT division_key, stage, count(*) AS n_lines, list(days::INT ORDER BY days) AS sorted
    FROM durations
    WHERE days >= 0
    GROUP BY ALL
)
