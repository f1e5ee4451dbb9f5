SELECT row_number() OVER (ORDER BY s.affiliate, s.is_total, s.division_code, s.division_name) AS position,
       * REPLACE (affiliate || if(is_total, ' Total', '') AS affiliate,
                  coalesce(division_code::TEXT, '') AS division_code,
                  coalesce(division_name, '') AS division_name)
FROM ({{summary_with_subtotals}}) s
