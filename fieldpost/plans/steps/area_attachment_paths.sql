SELECT area_mgr_code, attachment_path FROM ({{area_recipients}})
