SELECT product_id, stock_quantity, reorder_threshold,
       CASE WHEN refreshed THEN TIMESTAMP '2025-07-01 02:00:00' ELSE updated_at END AS updated_at,
       refreshed
FROM (SELECT *, updated_at < TIMESTAMP '2025-06-30 02:00:00' AS refreshed FROM ops_inventory)
