SELECT *, unknown_sales > 0 OR unknown_clients > 0 AS integrity_warning
FROM (
    SELECT count(*) AS total_payments,
           count(*) FILTER (sale_id NOT IN (SELECT sale_id FROM ops_sales)) AS unknown_sales,
           count(*) FILTER (client_id NOT IN (SELECT client_id FROM ops_clients))
               AS unknown_clients,
           count(*) FILTER (amount < 0) AS negative_amounts
    FROM ops_payments
)
