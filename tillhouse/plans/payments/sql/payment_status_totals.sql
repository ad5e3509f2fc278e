SELECT upper(trim(status, ' ')) AS status, count(*) AS payment_count,
       CAST(sum(amount) AS DECIMAL(20, 2)) AS total_amount
FROM ops_payments
GROUP BY 1
