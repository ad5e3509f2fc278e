WITH customers AS (
    SELECT client_id, CAST(arg_min(created_at, row_no) AS DATE) AS signup_date
    FROM typed_clients
    WHERE created_at IS NOT NULL AND full_name IS NOT NULL AND email IS NOT NULL
    GROUP BY client_id
),
products AS (
    SELECT product_id, arg_min(price, row_no) AS price
    FROM typed_products SEMI JOIN ops_categories USING (category_id)
    WHERE price IS NOT NULL AND product_name IS NOT NULL
    GROUP BY product_id
)
SELECT sale_id, CAST(sale_date_time AS DATE) AS date_key,
       strftime(sale_date_time, '%H:%M:%S') AS time_key, dayname(sale_date_time) AS day_of_week,
       client_id, signup_date, product_id, price, quantity, total_amount, payment_method,
       region_code
FROM sound_sales
JOIN customers USING (client_id)
JOIN products USING (product_id)
LEFT JOIN first_payments USING (sale_id)
LEFT JOIN named_regions USING (region_id)
QUALIFY row_no = min(row_no) OVER (PARTITION BY sale_id)
