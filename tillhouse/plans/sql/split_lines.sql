SELECT file_id, line_no, line_no > 1 AND coalesce(trim(line, ' '), '') <> '' AS is_data,
       CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
           nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
           FOR f IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),', 1)
       ] END AS fields
FROM payment_file_lines
