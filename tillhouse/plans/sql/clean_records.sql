SELECT * FROM (
    SELECT file_id, line_no, method, status,
           try_cast(regexp_extract(payment_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS payment_id,
           try_cast(regexp_extract(sale_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS sale_id,
           try_cast(regexp_extract(client_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS client_id,
           CASE WHEN regexp_full_match(left(trim(payment_date, ' '), 19),
                    '(\d\d/\d\d/\d{4}|\d{4}-\d\d-\d\d)( ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?')
                AND NOT contains(left(trim(payment_date, ' '), 19), '0000')
                THEN try_strptime(left(trim(payment_date, ' '), 19),
                    ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d',
                     '%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y'])
           END AS payment_date,
           replace(regexp_replace(amount, '[^0-9,.]', '', 'g'), ',', '.') AS digits
    FROM file_records
)
WHERE payment_id IS NOT NULL AND sale_id IS NOT NULL AND client_id IS NOT NULL
  AND payment_date IS NOT NULL AND regexp_full_match(digits, '\d+\.?\d*|\.\d+')
