SELECT * FROM request_lines WHERE status NOT IN ('On hold', 'Request Raised', 'Action pending / In Process')
