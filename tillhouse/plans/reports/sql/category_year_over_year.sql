WITH monthly AS (
    SELECT category_id, CAST(date_trunc('month', sale_date_time) AS DATE) AS month, category_name,
           CAST(sum(total_amount) AS DECIMAL(20, 2)) AS revenue
    FROM ops_sales JOIN named_products USING (product_id)
    GROUP BY ALL
)
SELECT m.*, b.revenue AS revenue_year_before,
       CASE WHEN b.revenue > 0 THEN 100 * (m.revenue - b.revenue) / b.revenue END AS growth_pct
FROM monthly m
LEFT JOIN monthly b ON b.category_id = m.category_id AND b.month = m.month - INTERVAL 1 YEAR
