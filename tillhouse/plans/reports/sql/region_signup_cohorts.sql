SELECT region_id, CAST(date_trunc('month', created_at) AS DATE) AS cohort_month, region_name,
       count(DISTINCT client_id) AS active_customers,
       CAST(sum(total_amount) AS DECIMAL(20, 2)) AS revenue
FROM ops_sales JOIN ops_clients USING (client_id) JOIN named_regions USING (region_id)
GROUP BY ALL
