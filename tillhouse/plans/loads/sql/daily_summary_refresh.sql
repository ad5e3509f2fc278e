SELECT sale_date, product_id, sales_count, total_quantity, revenue,
       CASE WHEN old_count = 0 THEN 'new'
            WHEN sales_count = old_count AND revenue = old_revenue
                 AND total_quantity IS NOT DISTINCT FROM old_quantity
            THEN 'same' ELSE 'changed' END AS state
FROM (
    SELECT CAST(sale_date_time AS DATE) AS sale_date, product_id,
           count(*) FILTER (is_final) AS sales_count,
           try_cast(sum(quantity) FILTER (is_final) AS BIGINT) AS total_quantity,
           CAST(sum(total_amount) FILTER (is_final) AS DECIMAL(20, 2)) AS revenue,
           count(*) FILTER (NOT in_batch) AS old_count,
           try_cast(sum(quantity) FILTER (NOT in_batch) AS BIGINT) AS old_quantity,
           sum(total_amount) FILTER (NOT in_batch) AS old_revenue
    FROM sales_around_last_month
    GROUP BY ALL
)
WHERE sales_count > 0
