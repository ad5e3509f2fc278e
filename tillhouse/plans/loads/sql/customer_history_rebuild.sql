WITH daily AS (
    SELECT * FROM typed_clients
    WHERE client_id IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY client_id, load_date)
),
opened AS (
    SELECT * FROM daily
    WINDOW days AS (PARTITION BY client_id ORDER BY load_date)
    QUALIFY row_number() OVER days = 1
         OR full_name IS DISTINCT FROM lag(full_name) OVER days
         OR email IS DISTINCT FROM lag(email) OVER days
)
SELECT client_id, CAST(row_number() OVER versions AS INTEGER) AS version, full_name, email,
       load_date AS start_date, lead(load_date) OVER versions - 1 AS end_date,
       end_date IS NULL AS current_flag
FROM opened
WINDOW versions AS (PARTITION BY client_id ORDER BY load_date)
