SELECT CAST(date_trunc('week', sale_date_time) AS DATE) AS week_start, count(*) AS sales_count,
       CAST(sum(total_amount) AS DECIMAL(20, 2)) AS revenue
FROM ops_sales
GROUP BY ALL
