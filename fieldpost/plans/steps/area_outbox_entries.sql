SELECT report, as_of, group_key, to_addr, cc_addr, n_rows, disposition FROM ({{area_packet}})
