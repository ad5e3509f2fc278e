WITH landed(table_name, row_count, revenue) AS (
    SELECT 'ops_sales', count(*), coalesce(sum(total_amount), 0) FROM ops_sales
    UNION ALL SELECT 'ops_categories', count(*), NULL FROM ops_categories
    UNION ALL SELECT 'ops_products', count(*), NULL FROM ops_products
    UNION ALL SELECT 'ops_clients', count(*), NULL FROM ops_clients
    UNION ALL SELECT 'ops_inventory', count(*), NULL FROM ops_inventory
    UNION ALL SELECT 'ops_payments', count(*), NULL FROM ops_payments
    UNION ALL SELECT 'ops_regions', count(*), NULL FROM ops_regions
),
modelled(table_name, row_count, revenue) AS (
    SELECT 'fact_sales', count(*), coalesce(sum(total_amount), 0) FROM source_facts
    UNION ALL SELECT 'dim_date', count(DISTINCT CAST(moment AS DATE)), NULL FROM source_moments
    UNION ALL SELECT 'dim_time', count(DISTINCT strftime(moment, '%X')), NULL FROM source_moments
    UNION ALL SELECT 'dim_customer', count(*), NULL FROM ops_clients
    UNION ALL SELECT 'dim_product', count(*), NULL FROM ops_products
    UNION ALL SELECT 'dim_region', count(*), NULL FROM ops_regions
    UNION ALL SELECT 'dim_payment_method', count(*), NULL FROM stored_methods
)
SELECT layer, table_name, row_count, CAST(revenue AS DECIMAL(20, 2)) AS revenue
FROM (
    SELECT 'raw' AS layer, * FROM landed
    UNION ALL SELECT unnest(['star', 'olap']), * FROM modelled
)
