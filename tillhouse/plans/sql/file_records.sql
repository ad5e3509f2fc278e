SELECT file_id, line_no,
       fields[list_position(names, 'payment_id')] AS payment_id,
       fields[list_position(names, 'sale_id')] AS sale_id,
       fields[list_position(names, 'client_id')] AS client_id,
       fields[list_position(names, 'payment_date')] AS payment_date,
       fields[list_position(names, 'amount')] AS amount,
       fields[list_position(names, 'method')] AS method,
       fields[list_position(names, 'status')] AS status
FROM split_lines JOIN file_headers USING (file_id)
WHERE len(missing) = 0 AND is_data AND len(fields) = len(names)
