SELECT * FROM typed_products SEMI JOIN ops_categories USING (category_id)
WHERE price IS NOT NULL AND product_name IS NOT NULL
