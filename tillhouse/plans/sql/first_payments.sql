SELECT sale_id, nullif(upper(trim(method, ' ')), '') AS payment_method
FROM ops_payments
QUALIFY payment_id = min(payment_id) OVER (PARTITION BY sale_id)
