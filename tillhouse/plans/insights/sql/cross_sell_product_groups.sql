WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS other
    FROM product_pairs
    WHERE pair_count >= 3
),
reached(origin, product_id) AS (
    SELECT product_id, product_id FROM checkout_products
    UNION SELECT origin, other FROM reached JOIN links USING (product_id) WHERE other > origin
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT product_id, min(origin) AS group_id FROM reached GROUP BY product_id)
