SELECT DISTINCT row_no, load_date,
       try_cast(regexp_extract(client_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS client_id,
       upper(trim(first_name, ' ')) || ' ' || upper(trim(last_name, ' ')) AS full_name,
       upper(trim(email, ' ')) AS email,
       CASE WHEN regexp_full_match(left(trim(created_at, ' '), 19),
                '(\d\d/\d\d/\d{4}|\d{4}-\d\d-\d\d)( ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?')
            AND NOT contains(left(trim(created_at, ' '), 19), '0000')
            THEN try_strptime(left(trim(created_at, ' '), 19),
                ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d',
                 '%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y'])
       END AS created_at
FROM raw_clients
