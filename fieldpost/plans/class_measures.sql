count(DISTINCT request_id)
    FILTER (status NOT IN ('On hold', 'Request Raised', 'Action pending / In Process')) AS n_dispatched,
count(DISTINCT request_id) FILTER (status = 'Action pending / In Process') AS n_pending,
count(DISTINCT request_id) FILTER (status = 'Dispatched & In Transit') AS n_in_transit,
count(DISTINCT request_id) FILTER (status = 'Out of stock') AS n_out_of_stock,
count(DISTINCT request_id) FILTER (status = 'Delivered') AS n_delivered,
count(DISTINCT request_id) FILTER (status = 'Return') AS n_returned,
count(DISTINCT request_id) FILTER (rto_reason = ' - Incomplete Address') AS n_bad_address,
count(DISTINCT request_id) FILTER (rto_reason = ' - Dr. Non contactable') AS n_unreachable,
count(DISTINCT request_id) FILTER (rto_reason = ' - Doctor refused to accept') AS n_refused
