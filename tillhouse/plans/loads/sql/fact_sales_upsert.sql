WITH candidates AS (
    SELECT *, load_date >= DATE '2025-01-01' AS merged
    FROM sound_sales
    SEMI JOIN ops_clients USING (client_id) SEMI JOIN ops_products USING (product_id)
)
SELECT sale_id, CAST(sale_date_time AS DATE) AS date_key,
       strftime(sale_date_time, '%H:%M:%S') AS time_key, client_id, product_id, quantity,
       total_amount, r.region_id, payment_method,
       CASE WHEN NOT merged THEN 'kept'
            WHEN min(merged) OVER (PARTITION BY sale_id) THEN 'inserted'
            ELSE 'updated' END AS action
FROM candidates c
LEFT JOIN first_payments USING (sale_id)
LEFT JOIN ops_regions r ON r.region_id = c.region_id
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY merged DESC, row_no DESC) = 1
