SELECT group_key::BIGINT AS division_code, 'division-' || group_key || '-1.eml' AS file_name, sender,
       to_addrs, cc_addrs, bcc_addrs, regexp_replace(subject, '[\r\n]', '', 'g') AS subject, html_body,
       true AS is_draft, ceil(n_rows / 1048575)::BIGINT AS n_attachments, n_rows AS n_attached_rows
FROM (SELECT *, {{decoded_recipients}} FROM ({{division_packet}}))
WHERE disposition <> 'hold' AND to_addrs IS NOT NULL
