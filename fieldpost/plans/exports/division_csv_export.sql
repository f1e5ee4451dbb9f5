SELECT coalesce(division_code::TEXT, 'none') AS division_key,
       row_number() OVER (PARTITION BY division_code ORDER BY row_id) AS line_no,
       CASE WHEN COLUMNS(* EXCLUDE (row_id))::TEXT <> '' THEN COLUMNS(* EXCLUDE (row_id)) END AS "\0"
FROM request_lines
