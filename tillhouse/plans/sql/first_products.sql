SELECT product_id, product_name, category_id, category_name, price
FROM typed_products LEFT JOIN named_categories USING (category_id)
WHERE product_id IS NOT NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY product_id)
