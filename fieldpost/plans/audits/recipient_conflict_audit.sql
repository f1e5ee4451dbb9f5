WITH sightings AS (
    SELECT *, lower(trim(nullif(raw, '0'), ' ')) AS address
    FROM (
        SELECT row_id, unnest(['rep', 'area', 'zone']) AS emp_role,
               unnest([rep_code, area_mgr_code, zone_mgr_code]) AS emp_code,
               unnest([rep_email, area_mgr_email, zone_mgr_email]) AS raw
        FROM request_lines
    )
    WHERE emp_code IS NOT NULL
)
SELECT emp_role, emp_code, first(raw ORDER BY row_id) AS first_addr,
       first(address ORDER BY n DESC, row_id) FILTER (address IS NOT NULL) AS commonest_addr,
       count(DISTINCT address) AS n_addresses, count(*) - count(address) AS n_unusable
FROM (SELECT *, count(*) OVER (PARTITION BY emp_role, emp_code, address) AS n FROM sightings)
GROUP BY emp_role, emp_code
HAVING n_addresses > 1 OR (n_addresses = 1 AND coalesce(first_addr, '0') = '0')
