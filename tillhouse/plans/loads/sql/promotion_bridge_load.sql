SELECT l.product_id, promotion_id, product_name,
       upper(trim(promotion_name, ' ')) AS promotion_name, start_date, end_date, allocation_pct,
       d.price,
       CASE WHEN d.price < 20 THEN 'Low' WHEN d.price < 100 THEN 'Medium'
            WHEN d.price >= 100 THEN 'High' END AS price_tier
FROM product_promotions l
JOIN first_products USING (product_id)
JOIN promotions USING (promotion_id)
ASOF LEFT JOIN daily_prices d ON d.product_id = l.product_id AND start_date >= d.load_date
