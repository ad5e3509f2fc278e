SELECT * FROM ops_sales
WHERE client_id IN (SELECT client_id FROM ops_clients)
  AND product_id IN (SELECT product_id FROM ops_products)
