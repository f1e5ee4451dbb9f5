SELECT row_id, area_mgr_code::TEXT AS group_key FROM request_lines
