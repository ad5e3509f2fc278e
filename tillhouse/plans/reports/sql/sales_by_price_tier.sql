SELECT CAST(date_trunc('month', sale_date_time) AS DATE) AS month,
       CASE WHEN price IS NULL THEN 'Unknown' WHEN price < 20 THEN 'Low'
            WHEN price < 100 THEN 'Medium' ELSE 'High' END AS price_tier,
       count(*) AS sales_count,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(total_amount) AS DECIMAL(20, 2)) AS revenue,
       CAST(sum(quantity * CAST(price AS DECIMAL(21, 2))) AS DECIMAL(31, 2)) AS list_value
FROM ops_sales s
ASOF LEFT JOIN daily_prices p
    ON p.product_id = s.product_id AND p.load_date <= CAST(sale_date_time AS DATE)
GROUP BY ALL
