SELECT product_id, product_name, category_name, count(*) AS sales_count,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(total_amount) AS DECIMAL(20, 2)) AS revenue
FROM ops_sales JOIN named_products USING (product_id)
GROUP BY ALL
