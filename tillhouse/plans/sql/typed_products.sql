SELECT DISTINCT row_no, load_date,
       try_cast(regexp_extract(product_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS product_id,
       upper(trim(name, ' ')) AS product_name,
       try_cast(regexp_extract(category_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS category_id,
       try_cast(try_cast(regexp_extract(replace(replace(price, ' ', ''), ',', '.'),
           '^([+-]?(\d+(\.\d{0,3})?|\.\d{1,3}))\d*$', 1) AS DECIMAL(18, 3)) AS DECIMAL(10, 2))
           AS price
FROM raw_products
