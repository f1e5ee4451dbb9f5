-- One row per employee and member of their chain, starting with themselves.
WITH RECURSIVE staff AS ({{current_staff}}), chains(emp_code, member, email, next_up, visited) AS (
    SELECT emp_code, emp_code, email, manager_code, [emp_code] FROM staff
    UNION ALL
    SELECT c.emp_code, s.emp_code, s.email, s.manager_code, list_append(c.visited, s.emp_code)
    FROM chains c JOIN staff s ON s.emp_code = c.next_up
    WHERE NOT list_contains(c.visited, s.emp_code)
)
SELECT emp_code, member, email, (len(visited) - 1)::INT AS hops,
       coalesce(list_contains(visited, next_up), false) AS loops
FROM chains
