SELECT sale_id, row_number() OVER (ORDER BY sale_id) AS position, region_id, region_name,
       total_amount
FROM ops_sales LEFT JOIN ops_regions USING (region_id)
