SELECT *, CAST(sum(sales_count) OVER (ORDER BY sale_date) AS BIGINT) AS running_count,
       avg(revenue) OVER (ORDER BY sale_date ROWS 6 PRECEDING) AS moving_revenue
FROM (
    SELECT CAST(sale_date_time AS DATE) AS sale_date, count(*) AS sales_count,
           CAST(sum(total_amount) AS DECIMAL(20, 2)) AS revenue
    FROM ops_sales
    GROUP BY ALL
)
