SELECT sale_key, sale_id, real_date AS date_key, coalesce(real_time, '00:00:00') AS time_key,
       product_key, customer_key, quantity, total_amount, payment_method_key
FROM (SELECT DISTINCT * FROM dated_archive WHERE sale_id IS NOT NULL)
