SELECT day_part, product_name, count(*) AS sales_count
FROM sales_with_day_part JOIN named_products USING (product_id)
GROUP BY ALL
