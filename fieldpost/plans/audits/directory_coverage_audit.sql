WITH divisions AS (
    SELECT division_code, first(directory_name ORDER BY row_id) FILTER (is_entry) AS directory_name,
           count(*) FILTER (NOT is_entry) AS n_lines, count(DISTINCT request_id) AS n_requests,
           count(*) FILTER (is_entry) AS n_entries,
           count(DISTINCT lower(trim(email, ' '))) FILTER (trim(email, ' ') NOT IN ('', '0')) AS n_addresses,
           count(DISTINCT directory_name) AS n_names
    FROM (
        SELECT *, false AS is_entry FROM request_lines
        UNION ALL BY NAME SELECT *, true AS is_entry FROM division_directory
    )
    WHERE division_code IS NOT NULL
    GROUP BY division_code
)
SELECT *, CASE WHEN n_entries = 0 THEN 'not_in_directory' WHEN n_lines = 0 THEN 'unused'
               WHEN n_addresses = 0 THEN 'no_recipient' WHEN n_names > 1 THEN 'name_conflict' ELSE 'ok' END AS finding
FROM divisions
