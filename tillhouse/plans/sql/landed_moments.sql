SELECT sale_date_time AS moment FROM typed_sales WHERE sale_date_time IS NOT NULL
UNION SELECT created_at FROM typed_clients WHERE created_at IS NOT NULL
UNION SELECT payment_date FROM ops_payments
UNION SELECT updated_at FROM ops_inventory
