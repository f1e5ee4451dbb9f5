SELECT CASE grouping(z, a, r) WHEN 0 THEN 'rep' WHEN 1 THEN 'area' WHEN 3 THEN 'zone' ELSE 'all' END AS tier,
       coalesce(z, 'all') AS zone_key, coalesce(a, 'all') AS area_key, coalesce(r, 'all') AS rep_key,
       count(*) AS n_lines, {{status_measures}}
FROM (
    SELECT *, coalesce(zone_mgr_code::TEXT, 'none') AS z, coalesce(area_mgr_code::TEXT, 'none') AS a,
           coalesce(rep_code::TEXT, 'none') AS r
    FROM request_lines
)
GROUP BY ROLLUP (z, a, r)
