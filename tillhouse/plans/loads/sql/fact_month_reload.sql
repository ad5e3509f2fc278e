SELECT CAST(date_trunc('month', sale_date_time) AS DATE) AS month,
       count(*) FILTER (NOT in_batch) AS sales_before,
       coalesce(sum(total_amount) FILTER (NOT in_batch), 0)::DECIMAL(20, 2) AS revenue_before,
       count(*) FILTER (is_final) AS sales_after,
       coalesce(sum(total_amount) FILTER (is_final), 0)::DECIMAL(20, 2) AS revenue_after,
       bool_or(in_batch OR NOT is_final) AS rewritten
FROM sales_around_last_month
GROUP BY ALL
