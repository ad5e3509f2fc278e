SELECT region_id, region_name, region_code, count(*) AS sales_count,
       CAST(sum(total_amount) AS DECIMAL(20, 2)) AS revenue, avg(total_amount) AS mean_basket,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(min(sale_date_time) AS DATE) AS first_sale,
       CAST(max(sale_date_time) AS DATE) AS last_sale
FROM ops_sales JOIN named_regions USING (region_id)
GROUP BY ALL
