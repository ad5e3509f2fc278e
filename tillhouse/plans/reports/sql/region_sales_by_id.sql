SELECT region_id, region_name, region_code, count(sale_id) AS sales_count,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20, 2)) AS revenue
FROM ops_regions FULL JOIN ops_sales USING (region_id)
GROUP BY ALL
ORDER BY region_id
