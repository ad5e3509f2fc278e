SELECT product_id, load_date AS start_date,
       lead(load_date) OVER (PARTITION BY product_id ORDER BY load_date) - 1 AS end_date,
       end_date IS NULL AS current_flag, price,
       CASE WHEN price < 20 THEN 'Low' WHEN price < 100 THEN 'Medium' ELSE 'High' END AS price_tier
FROM (
    SELECT * FROM daily_prices
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY load_date)
)
