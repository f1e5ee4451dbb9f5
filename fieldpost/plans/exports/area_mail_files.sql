SELECT group_key::BIGINT AS area_mgr_code, 'area-' || group_key || '-1.eml' AS file_name, sender,
       trim(regexp_replace(to_addr, '[\r\n]', '', 'g'), ' ') AS to_addr,
       trim(regexp_replace(cc_addr, '[\r\n]', '', 'g'), ' ') AS cc_addr,
       subject, html_body, ceil(n_rows / 1048575)::BIGINT AS n_attachments, n_rows
FROM ({{area_packet}})
