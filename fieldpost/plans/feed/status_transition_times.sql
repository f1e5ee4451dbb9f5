SELECT division_key, from_status, to_status, count(*) AS n_moves,
       count(*) / sum(count(*)) OVER (PARTITION BY division_key, from_status) AS share,
       avg(hours) AS mean_hours, median(hours) AS median_hours, max(hours) AS max_hours
FROM (
    SELECT coalesce(division_code::TEXT, 'none') AS division_key, lag(status) OVER versions AS from_status,
           status AS to_status, epoch(valid_from - lag(valid_from) OVER versions) / 3600 AS hours
    FROM ({{status_runs}})
    WINDOW versions AS (PARTITION BY request_id, item_code ORDER BY version_no)
)
WHERE from_status IS NOT NULL
GROUP BY division_key, from_status, to_status
