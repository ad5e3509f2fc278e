WITH popularity AS (SELECT product_id, count(*) AS checkouts FROM checkout_products GROUP BY ALL)
SELECT product_a, product_b, pair_count, a.checkouts AS count_a, b.checkouts AS count_b,
       pair_count / count_a AS confidence_a_to_b, pair_count / count_b AS confidence_b_to_a,
       pair_count * (SELECT count(DISTINCT (client_id, sale_date_time)) FROM checkout_products)
           / (count_a * count_b) AS lift
FROM product_pairs
JOIN popularity a ON a.product_id = product_a
JOIN popularity b ON b.product_id = product_b
WHERE pair_count >= 2
