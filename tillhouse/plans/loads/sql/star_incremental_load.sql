WITH clients AS (SELECT client_id, min(load_date) AS client_seen FROM typed_clients GROUP BY ALL),
products AS (SELECT product_id, min(load_date) AS product_seen FROM typed_products GROUP BY ALL)
SELECT sale_id, client_id, product_id,
       CAST(strftime(sale_date_time, '%Y%m%d') AS INTEGER) AS date_key, quantity, total_amount,
       CASE WHEN greatest(load_date, client_seen, product_seen) < DATE '2025-01-01'
            THEN 1 ELSE 2 END AS loaded_in_run
FROM sound_sales JOIN clients USING (client_id) JOIN products USING (product_id)
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY loaded_in_run, row_no) = 1
