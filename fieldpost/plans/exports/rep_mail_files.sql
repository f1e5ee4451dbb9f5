SELECT group_key::BIGINT AS rep_code, 'rep-' || group_key || '-1.eml' AS file_name, sender, to_addrs, subject, html_body
FROM (SELECT *, {{decoded_recipients}} FROM ({{rep_digest}}))
WHERE disposition <> 'hold' AND to_addrs IS NOT NULL
