SELECT * FROM sound_sales
JOIN first_clients USING (client_id) JOIN first_products USING (product_id)
QUALIFY row_no = min(row_no) OVER (PARTITION BY sale_id)
