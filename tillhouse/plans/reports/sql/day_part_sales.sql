SELECT day_part, count(*) AS sales_count, CAST(sum(total_amount) AS DECIMAL(20, 2)) AS revenue,
       avg(total_amount) AS mean_basket
FROM sales_with_day_part
GROUP BY ALL
