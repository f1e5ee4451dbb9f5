SELECT area_mgr_code,
       first(area_mgr_email ORDER BY row_id) AS to_addr,
       nullif(first(zone_mgr_email ORDER BY row_id), '0') AS cc_addr,
       'ABM_files_2025-01-31/Sample Request Raised - '
           || regexp_replace(coalesce(first(area_code ORDER BY row_id), ''), '[^A-Za-z0-9 -]', '_', 'g')
           || '_' || area_mgr_code || '.xlsx' AS attachment_path,
       count(*) AS n_rows
FROM request_lines
WHERE area_mgr_code IS NOT NULL AND area_mgr_email <> '0'
GROUP BY area_mgr_code
