SELECT CAST(row_number() OVER (ORDER BY sum(quantity) DESC, product_name) AS INTEGER) AS position,
       product_name, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM ops_sales JOIN named_products USING (product_id)
GROUP BY product_name
QUALIFY position <= 5
