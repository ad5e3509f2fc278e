SELECT * FROM first_products
