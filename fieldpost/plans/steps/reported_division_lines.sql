SELECT * FROM request_lines WHERE division_code IN (SELECT division_code FROM ({{participation_counts}}))
