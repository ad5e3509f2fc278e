WITH runs AS (
    SELECT * FROM (VALUES (1, DATE '2025-01-01'), (2, DATE 'infinity')) AS runs(run, until)
),
customers AS (
    SELECT 'star' AS model, client_id, min(load_date) AS since FROM typed_clients GROUP BY ALL
    UNION ALL
    SELECT 'olap', client_id, min(load_date) FROM complete_clients GROUP BY ALL
),
products AS (
    SELECT 'star' AS model, product_id, min(load_date) AS since FROM typed_products GROUP BY ALL
    UNION ALL
    SELECT 'olap', product_id, min(load_date) FROM complete_products GROUP BY ALL
),
methods AS (
    SELECT run, sale_id, nullif(upper(trim(arg_min(method, payment_id), ' ')), '') AS method
    FROM ops_payments JOIN runs ON payment_date < until
    GROUP BY ALL
),
facts AS (
    SELECT model, run, s.*, method
    FROM sound_sales s
    JOIN customers c USING (client_id)
    JOIN products p USING (model, product_id)
    JOIN runs ON greatest(load_date, c.since, p.since) < until
    LEFT JOIN methods USING (run, sale_id)
    QUALIFY row_no = max(row_no) OVER (PARTITION BY model, run, sale_id)
)
SELECT f.model, f.sale_id, CAST(f.sale_date_time AS DATE) AS sale_date,
       strftime(f.sale_date_time, '%H:%M:%S') AS sale_time, f.client_id, f.product_id, f.quantity,
       f.total_amount, f.method AS payment_method, r.region_id,
       e.total_amount AS earlier_amount, e.method AS earlier_method
FROM facts f
LEFT JOIN facts e ON e.run = 1 AND e.model = f.model AND e.sale_id = f.sale_id
LEFT JOIN ops_regions r ON r.region_id = f.region_id
WHERE f.run = 2
