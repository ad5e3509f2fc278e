WITH found(check_name, violations) AS (
    SELECT 'product_category', count(*)
    FROM ops_products ANTI JOIN ops_categories USING (category_id)
    UNION ALL SELECT 'sale_client', count(*) FROM ops_sales ANTI JOIN ops_clients USING (client_id)
    UNION ALL
    SELECT 'sale_product', count(*) FROM ops_sales ANTI JOIN ops_products USING (product_id)
    UNION ALL
    SELECT 'product_inventory', count(*) FROM ops_products ANTI JOIN ops_inventory USING (product_id)
    UNION ALL SELECT 'payment_amount', count(*) FROM mismatched_payments
)
SELECT *, CASE WHEN violations = 0 THEN 'ok' WHEN check_name = 'product_inventory' THEN 'warning'
               ELSE 'error' END AS severity
FROM found
