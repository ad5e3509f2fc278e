SELECT file_id, line_no, payment_id, sale_id, client_id,
       strftime(payment_date, '%Y-%m-%d %H:%M:%S') AS payment_date,
       CAST(digits AS DOUBLE) AS amount, method, status
FROM clean_records
