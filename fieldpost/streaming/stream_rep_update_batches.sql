WITH paused AS (
    SELECT *, logged_at > lag(logged_at) OVER (PARTITION BY rep_code ORDER BY logged_at) + INTERVAL 1 HOUR AS starts
    FROM (SELECT DISTINCT * FROM status_updates WHERE rep_code IS NOT NULL)
)
SELECT rep_code, min(logged_at) AS first_at, max(logged_at) AS last_at, count(*) AS n_updates,
       count(DISTINCT request_id) AS n_requests, count(*) FILTER (status = 'Return') AS n_returns
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY rep_code ORDER BY logged_at) AS bundle FROM paused)
GROUP BY rep_code, bundle
