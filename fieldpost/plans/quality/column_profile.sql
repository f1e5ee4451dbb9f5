WITH cells AS (
    SELECT *, count(*) OVER (PARTITION BY column_name, cell) AS n
    FROM (SELECT COLUMNS(*)::TEXT FROM request_lines)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
)
SELECT column_name, count(*) - count(cell) AS n_null, count(*) FILTER (cell = '0') AS n_zero,
       count(*) FILTER (cell LIKE ' %' OR cell LIKE '% ') AS n_padded, count(DISTINCT cell) AS n_distinct,
       max(length(cell))::INT AS max_length,
       first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS n_top
FROM cells
GROUP BY column_name
