WITH cells AS (
    SELECT row_id, raw.division_code, unnest(['request_date', 'dispatch_date', 'delivery_date']) AS column_name,
           unnest([raw.request_date, raw.dispatch_date, raw.delivery_date]) AS cell,
           unnest([dated.request_date, dated.dispatch_date, dated.delivery_date]) AS read_as
    FROM request_lines raw JOIN ({{dated_lines}}) dated USING (row_id)
), swapped AS (
    SELECT *, if(regexp_full_match(cell, '\d\d?/\d\d?/\d{4}') AND NOT contains(cell, '0000'),
                 try_strptime(cell, '%d/%m/%Y')::DATE, NULL) AS day_first
    FROM cells
)
SELECT coalesce(division_code::TEXT, 'none') AS division_key, column_name,
       CASE WHEN cell IS NULL THEN 'missing'
            WHEN read_as IS NULL THEN if(day_first IS NULL, 'unreadable', 'day_first')
            WHEN read_as <> day_first THEN 'ambiguous'
            WHEN contains(cell, '/') THEN 'month_first'
            WHEN contains(cell, ':') THEN 'iso_time'
            WHEN regexp_matches(cell, '[A-Za-z]') THEN 'month_name'
            ELSE 'iso' END AS date_form,
       count(*) AS n_lines, first(cell ORDER BY row_id) AS example
FROM swapped
GROUP BY ALL
