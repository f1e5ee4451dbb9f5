SELECT division_code, {{class_measures}} FROM request_lines GROUP BY division_code
