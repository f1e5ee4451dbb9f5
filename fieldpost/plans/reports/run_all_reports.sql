SELECT report, disposition, count(*) AS n_messages, sum(n_rows)::BIGINT AS n_lines,
       sum(if(report = 'rep', 0, ceil(n_rows / 1048575)))::BIGINT AS n_workbooks
FROM (
    SELECT 'rep' AS report, if(to_addr IS NULL, 'hold', 'send') AS disposition, n_rows FROM ({{rep_recipients}})
    UNION ALL SELECT 'area', 'send', n_rows FROM ({{area_recipients}})
    UNION ALL SELECT 'division', if(to_addr IS NULL, 'hold', 'draft'), n_rows FROM ({{division_routes}})
)
GROUP BY report, disposition
