SELECT CAST(grouping(month, region_id, category_id, payment_method) AS INTEGER) AS level,
       month, region_id, category_id, payment_method, count(*) AS sales_count,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(total_amount) AS DECIMAL(20, 2)) AS revenue,
       count(DISTINCT client_id) AS customers
FROM (
    SELECT *, CAST(date_trunc('month', sale_date_time) AS DATE) AS month
    FROM ops_sales
    LEFT JOIN ops_products USING (product_id)
    LEFT JOIN first_payments USING (sale_id)
)
GROUP BY CUBE (month, region_id, category_id, payment_method)
HAVING count(*) > 0
