WITH entries AS (
    SELECT doctor_code, item_code, request_id, min(request_date) AS request_date,
           coalesce(sum(quantity) FILTER (quantity > 0), 0) AS units
    FROM ({{dated_lines}})
    WHERE doctor_code IS NOT NULL AND item_code IS NOT NULL AND request_id IS NOT NULL AND request_date IS NOT NULL
    GROUP BY doctor_code, item_code, request_id
)
SELECT doctor_code, item_code, request_id, request_date, lag(request_id) OVER in_order AS previous_request_id,
       (request_date - lag(request_date) OVER in_order)::INT AS gap_days,
       count(*) OVER span AS n_requests_30d, (sum(units) OVER span)::BIGINT AS units_30d
FROM entries
WINDOW in_order AS (PARTITION BY doctor_code, item_code ORDER BY request_date, request_id),
       span AS (PARTITION BY doctor_code, item_code ORDER BY request_date RANGE INTERVAL 30 DAYS PRECEDING)
QUALIFY gap_days <= 30
