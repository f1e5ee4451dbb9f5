SELECT zone_mgr_code, coalesce(area_mgr_code::TEXT, 'none') AS area_key, to_addr, count(*) AS n_rows,
       {{status_measures}}
FROM (
    SELECT *, first_value(zone_mgr_email) OVER (PARTITION BY zone_mgr_code ORDER BY row_id) AS to_addr
    FROM request_lines
    WHERE zone_mgr_code IS NOT NULL AND zone_mgr_email <> '0'
)
GROUP BY ALL
