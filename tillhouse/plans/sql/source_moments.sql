SELECT sale_date_time AS moment FROM ops_sales
UNION SELECT created_at FROM ops_clients
UNION SELECT payment_date FROM ops_payments
UNION SELECT updated_at FROM ops_inventory
