SELECT *, rank() OVER (ORDER BY revenue DESC) AS revenue_rank
FROM (
    SELECT client_id,
           upper(trim(first_name, ' ')) || ' ' || upper(trim(last_name, ' ')) AS full_name,
           count(*) AS purchase_count, CAST(sum(total_amount) AS DECIMAL(20, 2)) AS revenue
    FROM ops_sales JOIN ops_clients USING (client_id)
    GROUP BY ALL
)
