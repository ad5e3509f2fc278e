SELECT region_id, sale_date, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20, 2)) AS revenue
FROM (
    SELECT region_id, CAST(unnest((
               SELECT generate_series(min(CAST(sale_date_time AS DATE)), max(CAST(sale_date_time AS DATE)),
                                      INTERVAL 1 DAY)
               FROM ops_sales)) AS DATE) AS sale_date
    FROM (SELECT DISTINCT region_id FROM ops_sales)
)
LEFT JOIN (SELECT *, CAST(sale_date_time AS DATE) AS sale_date FROM ops_sales)
    USING (region_id, sale_date)
GROUP BY ALL
