WITH messages AS (
    SELECT 'rep' AS report, rep_code AS code, n_rows, to_addr, NULL AS copied FROM ({{rep_recipients}})
    UNION ALL SELECT 'area', area_mgr_code, n_rows, to_addr, cc_addr FROM ({{area_recipients}})
    UNION ALL SELECT report, division_code, n_rows, to_addr, concat_ws(';', cc, bcc)
    FROM ({{division_routes}}) LEFT JOIN cc_rules USING (affiliate) JOIN report_templates ON report = 'division'
), named AS (
    SELECT report, code, n_rows, lower(trim(piece, ' ')) AS mailbox, bool_or(direct) AS direct
    FROM (
        SELECT *, unnest(split(to_addr, ';')) AS piece, true AS direct FROM messages
        UNION ALL SELECT *, unnest(split(copied, ';')), false FROM messages
    )
    WHERE to_addr IS NOT NULL
    GROUP BY ALL
)
SELECT mailbox, count(*) AS n_messages, count(*) FILTER (direct) AS n_direct, count(DISTINCT report) AS n_reports,
       sum(n_rows)::BIGINT AS n_lines
FROM named
WHERE mailbox NOT IN ('', '0')
GROUP BY mailbox
