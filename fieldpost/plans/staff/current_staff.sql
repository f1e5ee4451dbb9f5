SELECT * FROM staff_roster
WHERE valid_from <= DATE '2025-01-31'
QUALIFY row_number() OVER (PARTITION BY emp_code ORDER BY valid_from DESC, roster_id DESC) = 1
