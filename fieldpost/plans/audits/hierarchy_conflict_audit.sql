SELECT relation, child, parent, count(*) OVER siblings AS n_parents, count(*) AS n_lines,
       min(row_id) = min(min(row_id)) OVER siblings AS is_first,
       max(row_id) = max(max(row_id)) OVER siblings AS is_last
FROM (
    SELECT row_id,
           unnest(['rep_area', 'area_zone', 'territory_manager', 'division_affiliate', 'division_name']) AS relation,
           unnest([rep_code::TEXT, area_mgr_code::TEXT, area_code, division_code::TEXT, division_code::TEXT]) AS child,
           unnest([area_mgr_code::TEXT, zone_mgr_code::TEXT, area_mgr_code::TEXT, affiliate, division_name]) AS parent
    FROM request_lines
)
WHERE child IS NOT NULL AND parent IS NOT NULL
GROUP BY relation, child, parent
WINDOW siblings AS (PARTITION BY relation, child)
QUALIFY n_parents > 1
