SELECT m.report, m.member, m.label, m.category AS category_name, count(*) AS sales_count,
       try_cast(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(total_amount) AS DECIMAL(20, 2)) AS revenue, avg(total_amount) AS mean_basket
FROM (
    SELECT quantity, total_amount, unnest(CAST([
        ('customer', CAST(client_id AS VARCHAR), full_name, NULL),
        ('product', CAST(product_id AS VARCHAR), product_name, category_name),
        ('weekday', CAST(isodow(sale_date_time) AS VARCHAR), dayname(sale_date_time), NULL),
        ('month', strftime(sale_date_time, '%Y-%m'), NULL, NULL),
        ('day_part', CASE WHEN hour(sale_date_time) BETWEEN 6 AND 11 THEN 'Matin'
                          WHEN hour(sale_date_time) BETWEEN 12 AND 17 THEN 'Après-midi'
                          WHEN hour(sale_date_time) BETWEEN 18 AND 22 THEN 'Soirée'
                          ELSE 'Nuit' END, NULL, NULL)
    ] AS STRUCT(report VARCHAR, member VARCHAR, label VARCHAR, category VARCHAR)[])) AS m
    FROM star_sales
)
GROUP BY ALL
