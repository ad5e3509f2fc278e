SELECT sale_id,
       CAST(strftime(sale_date_time, '%Y%m%d') AS INTEGER) AS date_key,
       CAST(strftime(sale_date_time, '%H%M%S') AS INTEGER) AS time_key,
       client_id, full_name, product_id, product_name, category_name, quantity, total_amount,
       payment_method, region_name
FROM sound_sales
JOIN first_clients USING (client_id)
JOIN first_products USING (product_id)
LEFT JOIN first_payments USING (sale_id)
LEFT JOIN named_regions USING (region_id)
QUALIFY row_no = min(row_no) OVER (PARTITION BY sale_id)
