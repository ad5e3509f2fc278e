SELECT payment_id, sale_id, client_id, payment_date,
       try_cast(try_cast(regexp_extract(digits, '^\d*\.?\d{0,3}') AS DECIMAL(18, 3))
           AS DECIMAL(10, 2)) AS amount,
       method, status, file_id, line_no
FROM clean_records
WHERE amount IS NOT NULL AND method IS NOT NULL AND status IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY file_id DESC, line_no DESC) = 1
