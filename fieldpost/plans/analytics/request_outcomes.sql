SELECT request_id, first(rep_code ORDER BY row_id) AS rep_code, first(division_code ORDER BY row_id) AS division_code,
       min(request_date) AS request_date, count(*) AS n_lines,
       count(*) FILTER (status = 'Delivered') AS n_delivered_lines,
       count(*) FILTER (status = 'Return') AS n_returned_lines,
       coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units,
       CASE WHEN n_delivered_lines = n_lines THEN 'delivered' WHEN n_delivered_lines > 0 THEN 'partly_delivered'
            WHEN n_returned_lines > 0 THEN 'returned' WHEN bool_or({{is_open}}) THEN 'open' ELSE 'other' END AS outcome,
       if(outcome = 'delivered', max(delivery_date) - min(request_date), NULL)::INT AS days_to_complete
FROM ({{dated_lines}})
WHERE request_id IS NOT NULL
GROUP BY request_id
