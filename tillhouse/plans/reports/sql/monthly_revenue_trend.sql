SELECT month_start, year(month_start)::INTEGER AS year, month(month_start)::INTEGER AS month,
       revenue, lag(revenue) OVER (ORDER BY month_start) AS previous_revenue
FROM (
    SELECT CAST(date_trunc('month', sale_date_time) AS DATE) AS month_start,
           CAST(sum(total_amount) AS DECIMAL(20, 2)) AS revenue
    FROM ops_sales
    GROUP BY ALL
)
