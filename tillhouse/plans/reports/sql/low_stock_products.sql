SELECT product_id, name AS product_name, stock_quantity, reorder_threshold
FROM ops_inventory JOIN ops_products USING (product_id)
WHERE stock_quantity <= reorder_threshold
