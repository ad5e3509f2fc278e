SELECT DISTINCT * EXCLUDE (sale_id_text)
FROM typed_sales
WHERE sale_id IS NOT NULL AND client_id IS NOT NULL AND product_id IS NOT NULL
  AND sale_date_time IS NOT NULL AND quantity IS NOT NULL AND total_amount IS NOT NULL
