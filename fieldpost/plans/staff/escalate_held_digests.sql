SELECT rep_code, n_rows, member AS recipient_code, email AS to_addr, hops
FROM (SELECT rep_code, n_rows FROM ({{rep_recipients}}) WHERE to_addr IS NULL)
LEFT JOIN ({{management_chains}}) ON emp_code = rep_code AND email <> '0'
QUALIFY row_number() OVER (PARTITION BY rep_code ORDER BY hops) = 1
