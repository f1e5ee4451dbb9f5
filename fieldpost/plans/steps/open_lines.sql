SELECT * FROM request_lines WHERE {{is_open}}
