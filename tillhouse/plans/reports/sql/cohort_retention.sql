WITH cohorts AS (
    SELECT client_id, CAST(date_trunc('month', created_at) AS DATE) AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM ops_clients
)
SELECT cohort_month, date_diff('month', cohort_month, sale_date_time)::INTEGER AS month_offset,
       cohort_size, count(DISTINCT client_id) AS active_customers,
       count(DISTINCT client_id) / cohort_size AS retention,
       CAST(sum(total_amount) AS DECIMAL(20, 2)) AS revenue
FROM ops_sales JOIN cohorts USING (client_id)
WHERE month_offset >= 0
GROUP BY 1, 2, 3
