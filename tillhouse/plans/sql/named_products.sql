SELECT product_id, upper(trim(name, ' ')) AS product_name, category_id, category_name
FROM ops_products LEFT JOIN named_categories USING (category_id)
