SELECT category_id, upper(trim(name, ' ')) AS category_name FROM ops_categories
