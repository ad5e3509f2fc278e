WITH facts AS (
    SELECT * FROM sound_sales
    SEMI JOIN first_clients USING (client_id) SEMI JOIN first_products USING (product_id)
    QUALIFY row_no = min(row_no) OVER (PARTITION BY sale_id)
)
SELECT *,
       CASE WHEN sum(revenue) OVER () > 0 THEN 100 * revenue / sum(revenue) OVER () ELSE 0 END
           AS revenue_pct,
       100 * sales_count / sum(sales_count) OVER () AS sales_pct
FROM (
    SELECT r.region_id, coalesce(region_name, 'Non défini') AS region_name,
           coalesce(region_code, 'N/A') AS region_code, count(*) AS sales_count,
           CAST(sum(total_amount) AS DECIMAL(20, 2)) AS revenue, avg(total_amount) AS mean_basket,
           try_cast(sum(quantity) AS BIGINT) AS total_quantity
    FROM facts s LEFT JOIN named_regions r ON r.region_id = s.region_id
    GROUP BY 1, 2, 3
)
