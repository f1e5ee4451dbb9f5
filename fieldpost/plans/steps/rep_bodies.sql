SELECT group_key::BIGINT AS rep_code, 1 AS part_no, html_body FROM ({{rep_digest}})
