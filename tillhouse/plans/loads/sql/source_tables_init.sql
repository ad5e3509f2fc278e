WITH products AS (SELECT * FROM ops_products SEMI JOIN ops_categories USING (category_id)),
inventory AS (SELECT * FROM ops_inventory SEMI JOIN products USING (product_id)),
sales AS (
    SELECT * FROM ops_sales
    SEMI JOIN products USING (product_id) SEMI JOIN ops_clients USING (client_id)
),
payments AS (
    SELECT * FROM ops_payments
    SEMI JOIN sales USING (sale_id) SEMI JOIN ops_clients USING (client_id)
)
SELECT *, offered_rows - loaded_rows AS skipped_rows
FROM (VALUES
    ('ops_categories', (SELECT count(*) FROM ops_categories), (SELECT count(*) FROM ops_categories)),
    ('ops_clients', (SELECT count(*) FROM ops_clients), (SELECT count(*) FROM ops_clients)),
    ('ops_products', (SELECT count(*) FROM ops_products), (SELECT count(*) FROM products)),
    ('ops_inventory', (SELECT count(*) FROM ops_inventory), (SELECT count(*) FROM inventory)),
    ('ops_sales', (SELECT count(*) FROM ops_sales), (SELECT count(*) FROM sales)),
    ('ops_payments', (SELECT count(*) FROM ops_payments), (SELECT count(*) FROM payments))
) AS counts(table_name, offered_rows, loaded_rows)
