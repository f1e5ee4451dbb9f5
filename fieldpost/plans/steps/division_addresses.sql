SELECT division_code, affiliate, n_rows, coalesce(string_agg(email, '; ' ORDER BY row_id), '') AS recipients,
       count(email) AS n_recipients
FROM ({{reported_divisions}})
JOIN division_directory USING (division_code)
GROUP BY ALL
