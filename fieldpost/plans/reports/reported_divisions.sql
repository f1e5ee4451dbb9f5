SELECT division_code, min(affiliate) FILTER (division_name IS NOT NULL) AS affiliate, count(*) AS n_rows
FROM request_lines
WHERE division_code IS NOT NULL
GROUP BY division_code
HAVING count(*) FILTER (request_lines.affiliate IS NOT NULL AND division_name IS NOT NULL) > 0
