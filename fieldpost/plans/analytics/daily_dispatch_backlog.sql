WITH stays AS (
    SELECT division_code, request_date AS entered,
           if(dispatch_date IS NULL, NULL, greatest(request_date, dispatch_date)) AS departed
    FROM ({{dated_lines}})
    WHERE division_code IS NOT NULL AND request_date IS NOT NULL AND (dispatch_date IS NOT NULL
          OR status IN ('Request Raised', 'Action pending / In Process', 'On hold', 'Out of stock'))
)
SELECT division_code, report_day, count(*) FILTER (entered = report_day) AS n_entered,
       count(*) FILTER (departed = report_day) AS n_left,
       count(*) FILTER (entered <= report_day AND (departed IS NULL OR departed > report_day)) AS n_backlog
FROM (SELECT *, DATE '2024-02-01' + unnest(range(366))::INT AS report_day FROM stays)
GROUP BY ALL
