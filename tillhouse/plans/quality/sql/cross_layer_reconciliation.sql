SELECT *, CAST(source_revenue - landed_revenue AS DECIMAL(20, 2)) AS difference,
       abs(difference) < 0.01 AS consistent
FROM (
    SELECT CAST(sale_date_time AS DATE) AS sale_date, r.region_id,
           count(*) FILTER (NOT landed) AS source_count,
           coalesce(sum(total_amount) FILTER (NOT landed), 0)::DECIMAL(20, 2) AS source_revenue,
           count(*) FILTER (landed) AS landed_count,
           coalesce(sum(total_amount) FILTER (landed), 0)::DECIMAL(20, 2) AS landed_revenue
    FROM (
        SELECT sale_date_time, region_id, total_amount, false AS landed FROM ops_sales
        UNION ALL SELECT sale_date_time, region_id, total_amount, true FROM current_sales
    ) s
    LEFT JOIN ops_regions r ON r.region_id = s.region_id
    GROUP BY ALL
)
