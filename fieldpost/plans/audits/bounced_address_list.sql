WITH attempts AS (
    SELECT *, max(attempted_at) FILTER (outcome = 'sent') OVER (PARTITION BY mailbox) AS last_sent_at
    FROM (SELECT DISTINCT *, lower(trim(to_addr, ' ')) AS mailbox FROM send_log)
    WHERE mailbox NOT IN ('', '0')
), addressed AS (
    SELECT lower(trim(unnest([rep_email, area_mgr_email, zone_mgr_email]), ' ')) AS mailbox, row_id FROM request_lines
)
SELECT mailbox, count(DISTINCT as_of) AS n_runs, count(*) AS n_bounces, min(attempted_at) AS first_bounce_at,
       last_sent_at, (SELECT count(DISTINCT row_id) FROM addressed a WHERE a.mailbox = attempts.mailbox) AS n_lines
FROM attempts
WHERE outcome = 'bounced' AND (last_sent_at IS NULL OR attempted_at > last_sent_at)
GROUP BY mailbox, last_sent_at
HAVING n_runs >= 2
