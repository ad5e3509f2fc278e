WITH sales AS (
    SELECT product_id, CAST(sale_date_time AS DATE) AS day, total_amount FROM ops_sales
),
periods AS (
    SELECT promotion_id, start_date,
           CAST(least(end_date, (SELECT max(day) FROM sales)) - start_date + 1 AS INTEGER) AS days
    FROM promotions
    WHERE days > 0 AND start_date - days >= (SELECT min(day) FROM sales)
),
spans AS (
    SELECT promotion_id, days, total_amount, day >= start_date AS during,
           (promotion_id, product_id) IN (
               SELECT (promotion_id, product_id)
               FROM product_promotions SEMI JOIN ops_products USING (product_id)
           ) AS own
    FROM periods LEFT JOIN sales ON day >= start_date - days AND day < start_date + days
),
totals AS (
    SELECT promotion_id, days,
           count(*) FILTER (own AND NOT during) AS sales_before,
           CAST(coalesce(sum(total_amount) FILTER (own AND NOT during), 0) AS DECIMAL(20, 2))
               AS revenue_before,
           count(*) FILTER (own AND during) AS sales_during,
           CAST(coalesce(sum(total_amount) FILTER (own AND during), 0) AS DECIMAL(20, 2))
               AS revenue_during,
           sum(total_amount) FILTER (NOT own AND NOT during) AS rest_before,
           coalesce(sum(total_amount) FILTER (NOT own AND during), 0) AS rest_during
    FROM spans GROUP BY ALL
)
SELECT * EXCLUDE (rest_before, rest_during),
       CASE WHEN revenue_before > 0 THEN revenue_during / revenue_before END AS lift,
       CASE WHEN rest_before > 0 THEN rest_during / rest_before END AS control_lift
FROM totals
