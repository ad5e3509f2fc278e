SELECT sale_id, client_id, total_amount, sale_date_time
FROM ops_sales ANTI JOIN ops_payments USING (sale_id)
