SELECT CAST(isodow(sale_date_time) AS INTEGER) AS day_of_week_num,
       dayname(sale_date_time) AS day_of_week, rpad(dayname(sale_date_time), 9, ' ') AS day_label,
       count(*) AS sales_count, CAST(sum(total_amount) AS DECIMAL(20, 2)) AS revenue,
       avg(total_amount) AS mean_basket
FROM ops_sales
GROUP BY ALL
