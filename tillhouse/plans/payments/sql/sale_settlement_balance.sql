SELECT sale_id, total_amount, attempts, paid_amount,
       CAST(total_amount - paid_amount AS DECIMAL(20, 2)) AS balance, last_paid_at,
       CASE WHEN attempts = 0 THEN 'no_payment' WHEN abs(balance) <= 0.01 THEN 'settled'
            WHEN balance > 0 THEN 'underpaid' ELSE 'overpaid' END AS settlement
FROM (
    SELECT sale_id, total_amount, count(payment_id) AS attempts,
           CAST(coalesce(sum(amount) FILTER (completed), 0) AS DECIMAL(20, 2)) AS paid_amount,
           max(payment_date) FILTER (completed) AS last_paid_at
    FROM ops_sales
    LEFT JOIN (SELECT *, upper(trim(status, ' ')) = 'COMPLETED' AS completed FROM ops_payments)
        USING (sale_id)
    GROUP BY ALL
)
