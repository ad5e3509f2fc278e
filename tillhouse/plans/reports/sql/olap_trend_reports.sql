WITH customers AS (
    SELECT client_id, arg_min(created_at, row_no) AS created_at FROM complete_clients GROUP BY 1
),
facts AS (
    SELECT * FROM sound_sales
    JOIN customers USING (client_id) SEMI JOIN complete_products USING (product_id)
    QUALIFY row_no = min(row_no) OVER (PARTITION BY sale_id)
),
periods AS (
    SELECT client_id, total_amount,
           unnest(['hour', 'second', 'weekday', 'week', 'month', 'cohort']) AS report,
           unnest([strftime(sale_date_time, '%H'), strftime(sale_date_time, '%H:%M:%S'),
                   dayname(sale_date_time),
                   strftime(date_trunc('week', sale_date_time), '%Y-%m-%d'),
                   strftime(sale_date_time, '%Y-%m'), strftime(created_at, '%Y-%m')]) AS period
    FROM facts
)
SELECT report, period, count(*) AS sales_count,
       CAST(sum(total_amount) AS DECIMAL(20, 2)) AS revenue, avg(total_amount) AS mean_basket,
       CASE report WHEN 'cohort' THEN count(DISTINCT client_id) END AS active_customers,
       CASE report WHEN 'month' THEN lag(revenue) OVER around END AS previous_revenue,
       CASE report WHEN 'second' THEN avg(sales_count) OVER around END AS moving_count
FROM periods
GROUP BY report, period
WINDOW around AS (PARTITION BY report ORDER BY period ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
