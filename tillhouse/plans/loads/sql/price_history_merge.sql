WITH initial AS (
    SELECT product_id, arg_min(price, row_no) AS price FROM typed_products
    WHERE product_id IS NOT NULL AND price IS NOT NULL
    GROUP BY product_id
),
opened AS (
    SELECT *, DATE '2024-01-02' AS start_date FROM initial
    UNION ALL
    SELECT product_id, price, DATE '2025-07-01'
    FROM ops_products ANTI JOIN initial USING (product_id, price)
)
SELECT product_id, start_date,
       lead(start_date) OVER (PARTITION BY product_id ORDER BY start_date) - 1 AS end_date,
       end_date IS NULL AS current_flag, price,
       CASE WHEN price < 20 THEN 'Low' WHEN price < 100 THEN 'Medium' ELSE 'High' END AS price_tier
FROM opened
