SELECT rep_code, 1 AS part_no, count(*) AS n_rows,
       to_json(list(struct_pack(request_id, item_code, quantity) ORDER BY row_id))::TEXT AS "rows"
FROM request_lines
WHERE rep_code IS NOT NULL
GROUP BY rep_code
