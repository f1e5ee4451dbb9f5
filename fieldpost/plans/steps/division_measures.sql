SELECT * FROM ({{participation_counts}}) JOIN ({{request_class_counts}}) USING (division_code)
