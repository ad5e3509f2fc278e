WITH sizes(check_name, value) AS (
    SELECT 'rows_raw_sales', count(*) FROM raw_sales
    UNION ALL SELECT 'rows_raw_clients', count(*) FROM raw_clients
    UNION ALL SELECT 'rows_raw_products', count(*) FROM raw_products
    UNION ALL SELECT 'rows_ops_categories', count(*) FROM ops_categories
)
SELECT *, false AS failed FROM sizes
UNION ALL SELECT 'rows_total', CAST(sum(value) AS BIGINT), sum(value) = 0 FROM sizes
UNION ALL
SELECT 'products_categories', count(*), count(*) > 0
FROM raw_products p ANTI JOIN ops_categories c ON p.category_id = c.category_id::TEXT
WHERE p.category_id <> ''
UNION ALL
SELECT 'sales_clients', count(*), count(*) > 0
FROM raw_sales ANTI JOIN raw_clients USING (client_id) WHERE client_id <> ''
UNION ALL
SELECT 'sales_products', count(*), count(*) > 0
FROM raw_sales ANTI JOIN raw_products USING (product_id) WHERE product_id <> ''
