SELECT DISTINCT client_id, sale_date_time, product_id FROM ops_sales WHERE quantity > 0
