WITH screened AS (
    SELECT row_no, load_date, sale_id_text, sale_id, count(*) AS copies,
           CASE WHEN sale_id IS NULL THEN 'bad_sale_id'
                WHEN s.client_id IS NULL THEN 'bad_client_id'
                WHEN s.product_id IS NULL THEN 'bad_product_id'
                WHEN sale_date_time IS NULL THEN 'bad_sale_date_time'
                WHEN quantity IS NULL THEN 'bad_quantity'
                WHEN total_amount IS NULL THEN 'bad_total_amount'
                WHEN c.client_id IS NULL THEN 'unknown_client'
                WHEN p.product_id IS NULL THEN 'unknown_product' END AS fault
    FROM typed_sales s
    LEFT JOIN first_clients c ON c.client_id = s.client_id
    LEFT JOIN first_products p ON p.product_id = s.product_id
    GROUP BY ALL
)
SELECT row_no, load_date, sale_id_text, coalesce(fault, 'repeated_sale') AS reason, copies
FROM screened
QUALIFY fault IS NOT NULL OR row_no > min(row_no) OVER (PARTITION BY sale_id, fault)
