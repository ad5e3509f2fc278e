SELECT product_id, load_date, price FROM typed_products
WHERE product_id IS NOT NULL AND price IS NOT NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY product_id, load_date)
