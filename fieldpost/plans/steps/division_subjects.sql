SELECT group_key::BIGINT AS division_code, subject FROM ({{division_packet}})
