WITH metrics(metric, value) AS (
    SELECT 'rows_ops_categories', count(*) FROM ops_categories
    UNION ALL SELECT 'rows_ops_products', count(*) FROM ops_products
    UNION ALL SELECT 'rows_ops_clients', count(*) FROM ops_clients
    UNION ALL SELECT 'rows_ops_sales', count(*) FROM ops_sales
    UNION ALL SELECT 'rows_ops_inventory', count(*) FROM ops_inventory
    UNION ALL SELECT 'rows_ops_payments', count(*) FROM ops_payments
    UNION ALL
    SELECT 'products_no_stock', count(*) FILTER (coalesce(stock_quantity, 0) = 0)
    FROM ops_products LEFT JOIN ops_inventory USING (product_id)
    UNION ALL
    SELECT 'sales_no_payment', count(*) FROM ops_sales ANTI JOIN ops_payments USING (sale_id)
    UNION ALL
    SELECT 'failed_payments', count(*) FROM ops_payments WHERE upper(trim(status, ' ')) = 'FAILED'
    UNION ALL
    SELECT 'pending_payments', count(*) FROM ops_payments WHERE upper(trim(status, ' ')) = 'PENDING'
    UNION ALL SELECT 'amount_inconsistencies', count(*) FROM mismatched_payments
    UNION ALL
    SELECT 'products_below_threshold', count(*) FILTER (stock_quantity <= reorder_threshold)
    FROM ops_inventory
)
SELECT *, metric IN ('sales_no_payment', 'amount_inconsistencies') AND value > 0 AS alert
FROM metrics
