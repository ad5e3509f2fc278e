SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_count
FROM checkout_products a JOIN checkout_products b USING (client_id, sale_date_time)
WHERE a.product_id < b.product_id
GROUP BY ALL
