SELECT file_id, names, data_lines,
       [name FOR name IN ['payment_id', 'sale_id', 'client_id', 'payment_date', 'amount', 'method',
                          'status'] IF list_position(names, name) IS NULL] AS missing
FROM (
    SELECT file_id, any_value(fields) FILTER (line_no = 1) AS names,
           count(*) FILTER (is_data) AS data_lines
    FROM split_lines GROUP BY file_id
)
