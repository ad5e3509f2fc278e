WITH best AS (
    SELECT product_id, name, CAST(sum(quantity) AS BIGINT) AS sold
    FROM ops_sales JOIN ops_products USING (product_id)
    GROUP BY ALL ORDER BY sold DESC, product_id LIMIT 1
),
favourite AS (
    SELECT upper(trim(method, ' ')) AS name, count(*) AS uses
    FROM ops_payments GROUP BY ALL ORDER BY uses DESC, name LIMIT 1
)
SELECT (SELECT count(*) FROM ops_categories) AS category_count,
       (SELECT count(*) FROM ops_products) AS product_count,
       (SELECT count(*) FROM ops_clients) AS client_count,
       count(*) AS sales_count,
       (SELECT count(*) FROM ops_inventory) AS inventory_count,
       (SELECT count(*) FROM ops_payments) AS payment_count,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20, 2)) AS revenue,
       count(DISTINCT client_id) AS active_clients,
       (SELECT product_id FROM best) AS top_product_id,
       coalesce((SELECT name FROM best), 'N/A') AS top_product_name,
       coalesce((SELECT sold FROM best), 0) AS top_product_quantity,
       coalesce((SELECT name FROM favourite), 'N/A') AS top_method,
       coalesce((SELECT uses FROM favourite), 0) AS top_method_count
FROM ops_sales
