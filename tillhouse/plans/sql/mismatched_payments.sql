SELECT payment_id, sale_id, total_amount AS sale_amount, amount AS payment_amount,
       CAST(abs(total_amount - amount) AS DECIMAL(11, 2)) AS difference
FROM ops_payments JOIN ops_sales USING (sale_id)
WHERE abs(total_amount - amount) > 0.01
