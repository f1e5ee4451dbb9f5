SELECT row_id, nullif(zone_mgr_email, '0') AS cc_addr FROM request_lines
