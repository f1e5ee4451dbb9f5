SELECT division_code, if(tidied = '', 'unspecified', tidied) AS reason, count(DISTINCT request_id) AS n_requests,
       count(DISTINCT request_id) FILTER (
           rto_reason IN (' - Incomplete Address', ' - Dr. Non contactable', ' - Doctor refused to accept')) AS n_exact,
       count(DISTINCT request_id) / max(n_all) AS share
FROM (
    SELECT *, trim(regexp_replace(lower(rto_reason), '[ \t\r\n]+', ' ', 'g'), ' -') AS tidied,
           count(DISTINCT request_id) OVER (PARTITION BY division_code) AS n_all
    FROM request_lines
    WHERE division_code IS NOT NULL AND request_id IS NOT NULL AND rto_reason IS NOT NULL
)
GROUP BY ALL
