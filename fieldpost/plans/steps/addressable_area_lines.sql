SELECT * FROM request_lines WHERE area_mgr_email <> '0'
