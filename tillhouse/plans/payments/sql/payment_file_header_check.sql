SELECT file_id, len(missing) = 0 AS valid,
       coalesce(array_to_string(missing, ','), '') AS missing_columns, data_lines
FROM file_headers
