SELECT * FROM status_updates
WHERE status IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id, item_code ORDER BY changed_at DESC, update_id DESC) = 1
