SELECT *, avg(sales_count) OVER around AS moving_count
FROM (
    SELECT strftime(sale_date_time, '%H:%M:%S') AS time_key, count(*) AS sales_count
    FROM ops_sales
    GROUP BY ALL
)
WINDOW around AS (ORDER BY time_key ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
