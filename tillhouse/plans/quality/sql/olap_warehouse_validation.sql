SELECT (SELECT count(DISTINCT CAST(moment AS DATE)) FROM source_moments) AS date_rows,
       (SELECT count(DISTINCT strftime(moment, '%X')) FROM source_moments) AS time_rows,
       (SELECT count(*) FROM ops_clients) AS customer_rows,
       (SELECT count(*) FROM ops_products) AS product_rows,
       (SELECT count(*) FROM stored_methods) AS method_rows,
       count(*) AS fact_rows,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20, 2)) AS revenue,
       coalesce(avg(total_amount), 0) AS mean_amount,
       count(DISTINCT client_id) AS distinct_customers,
       count(DISTINCT product_id) AS distinct_products,
       min(day) || ' - ' || max(day) AS date_range,
       min(clock) || ' - ' || max(clock) AS time_range
FROM (
    SELECT *, strftime(sale_date_time, '%Y-%m-%d') AS day, strftime(sale_date_time, '%X') AS clock
    FROM source_facts
)
