SELECT table_name, f[1] AS field_1, f[2] AS field_2, f[3] AS field_3, f[4] AS field_4,
       f[5] AS field_5, f[6] AS field_6, f[7] AS field_7
FROM (
    SELECT 'ops_categories' AS table_name, [category_id::TEXT, name] AS f FROM ops_categories
    UNION ALL
    SELECT 'ops_products', [product_id::TEXT, name, category_id::TEXT, price::TEXT]
    FROM ops_products
    UNION ALL
    SELECT 'ops_clients', [client_id::TEXT, first_name, last_name, email,
                           strftime(created_at, '%Y-%m-%d %H:%M:%S')]
    FROM ops_clients
    UNION ALL
    SELECT 'ops_sales', [sale_id::TEXT, client_id::TEXT, product_id::TEXT,
                         strftime(sale_date_time, '%Y-%m-%d %H:%M:%S'), quantity::TEXT,
                         total_amount::TEXT, region_id::TEXT]
    FROM ops_sales
    UNION ALL
    SELECT 'ops_inventory', [product_id::TEXT, stock_quantity::TEXT, reorder_threshold::TEXT,
                             strftime(updated_at, '%Y-%m-%d %H:%M:%S')]
    FROM ops_inventory
    UNION ALL
    SELECT 'ops_payments', [payment_id::TEXT, sale_id::TEXT, client_id::TEXT,
                            strftime(payment_date, '%Y-%m-%d %H:%M:%S'), amount::TEXT, method,
                            status]
    FROM ops_payments
    UNION ALL
    SELECT 'ops_regions', [region_id::TEXT, region_name, region_code,
                           strftime(created_at, '%Y-%m-%d %H:%M:%S')]
    FROM ops_regions
)
