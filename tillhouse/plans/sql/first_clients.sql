SELECT * EXCLUDE (row_no, load_date) FROM typed_clients
WHERE client_id IS NOT NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY client_id)
