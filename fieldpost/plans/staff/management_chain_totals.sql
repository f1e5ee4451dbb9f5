WITH chains AS ({{management_chains}})
SELECT *
FROM (
    SELECT emp_code, max(hops) AS depth, arg_max(member, hops) AS top_code, bool_or(loops) AS in_loop
    FROM chains
    GROUP BY emp_code
)
JOIN (
    SELECT member AS emp_code, count(DISTINCT chains.emp_code) - 1 AS n_below, count(DISTINCT request_id) AS n_raised,
           count(DISTINCT request_id) FILTER (status = 'Delivered') AS n_delivered,
           count(DISTINCT request_id) FILTER (status = 'Return') AS n_returned
    FROM chains LEFT JOIN request_lines ON rep_code = chains.emp_code
    GROUP BY member
) USING (emp_code)
