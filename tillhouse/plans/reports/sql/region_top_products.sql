SELECT region_id, CAST(row_number() OVER best_first AS INTEGER) AS position, region_name,
       product_id, product_name, category_name, sales_count, total_quantity, revenue,
       revenue / sales_count AS mean_amount,
       100 * revenue / nullif(sum(revenue) OVER (PARTITION BY region_id), 0) AS region_pct
FROM (
    SELECT region_id, region_name, product_id, product_name, category_name,
           count(*) AS sales_count, CAST(sum(quantity) AS BIGINT) AS total_quantity,
           CAST(sum(total_amount) AS DECIMAL(20, 2)) AS revenue
    FROM source_facts JOIN named_products USING (product_id) JOIN named_regions USING (region_id)
    GROUP BY ALL
)
WINDOW best_first AS (PARTITION BY region_id ORDER BY revenue DESC, product_id)
QUALIFY position <= 3
