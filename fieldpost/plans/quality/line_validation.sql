SELECT * FROM (
    SELECT row_id, unnest([
        CASE WHEN request_id IS NULL OR item_code IS NULL OR rep_code IS NULL OR division_code IS NULL
             THEN 'missing_key' END,
        CASE WHEN coalesce(quantity, 0) < 1 THEN 'bad_quantity' END,
        CASE WHEN request_date IS NULL THEN 'bad_request_date' END,
        CASE WHEN greatest(request_date, dispatch_date, delivery_date) > DATE '2025-01-31' THEN 'future_date' END,
        CASE WHEN dispatch_date < request_date OR delivery_date < dispatch_date OR delivery_date < request_date
             THEN 'date_order' END,
        CASE WHEN status IS NULL OR NOT (status IN ('Delivered', 'Return', 'Cancelled') OR {{is_open}})
             THEN 'unknown_status' END,
        CASE WHEN status = 'Delivered' AND delivery_date IS NULL THEN 'delivered_undated' END,
        CASE WHEN status = 'Return' AND rto_reason IS NULL THEN 'return_unexplained' END,
        CASE WHEN status = 'Dispatched & In Transit' AND (docket_no IS NULL OR transporter IS NULL)
             THEN 'untraceable' END
    ]) AS rule_name, request_id
    FROM ({{dated_lines}})
)
WHERE rule_name IS NOT NULL
