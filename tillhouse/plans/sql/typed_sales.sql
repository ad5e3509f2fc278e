SELECT row_no, load_date, sale_id AS sale_id_text,
       try_cast(regexp_extract(sale_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS sale_id,
       try_cast(regexp_extract(client_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS client_id,
       try_cast(regexp_extract(product_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS product_id,
       CASE WHEN regexp_full_match(left(trim(sale_date_time, ' '), 19),
                '(\d\d/\d\d/\d{4}|\d{4}-\d\d-\d\d)( ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?')
            AND NOT contains(left(trim(sale_date_time, ' '), 19), '0000')
            THEN try_strptime(left(trim(sale_date_time, ' '), 19),
                ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d',
                 '%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y'])
       END AS sale_date_time,
       try_cast(regexp_extract(quantity, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS quantity,
       try_cast(try_cast(regexp_extract(replace(replace(total_amount, ' ', ''), ',', '.'),
           '^([+-]?(\d+(\.\d{0,3})?|\.\d{1,3}))\d*$', 1) AS DECIMAL(18, 3)) AS DECIMAL(10, 2))
           AS total_amount,
       try_cast(regexp_extract(region_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS region_id
FROM raw_sales
