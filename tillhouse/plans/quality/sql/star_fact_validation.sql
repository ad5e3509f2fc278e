SELECT *, fact_rows + customer_rows + product_rows > 0
          AND date_orphans + customer_orphans + product_orphans = 0 AS passed
FROM (
    SELECT count(*) AS fact_rows,
           (SELECT count(*) FROM ops_clients) AS customer_rows,
           (SELECT count(*) FROM ops_products) AS product_rows,
           count(*) - count(real_date) AS date_orphans,
           count(*) - count(client_id) AS customer_orphans,
           count(*) - count(product_id) AS product_orphans,
           CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20, 2)) AS revenue,
           coalesce(avg(total_amount), 0) AS mean_amount,
           count(DISTINCT customer_key) AS distinct_customers,
           count(DISTINCT product_key) AS distinct_products
    FROM dated_archive
    LEFT JOIN ops_clients ON client_id = customer_key
    LEFT JOIN ops_products ON product_id = product_key
)
