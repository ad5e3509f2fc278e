SELECT *,
       CAST(sign(revenue) * ((CAST(abs(revenue) * 200 AS HUGEINT) + sales_count)
            // (2 * sales_count)) * 0.01 AS DECIMAL(10, 2)) AS mean_basket
FROM (
    SELECT CAST(hour(sale_date_time) AS INTEGER) AS hour, count(*) AS sales_count,
           CAST(sum(total_amount) AS DECIMAL(20, 2)) AS revenue
    FROM ops_sales
    GROUP BY ALL
)
