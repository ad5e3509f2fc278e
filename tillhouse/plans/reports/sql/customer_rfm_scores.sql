SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY -recency_days) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM (
    SELECT client_id,
           CAST(DATE '2025-07-01' - CAST(max(sale_date_time) AS DATE) AS INTEGER) AS recency_days,
           count(*) AS frequency, CAST(sum(total_amount) AS DECIMAL(20, 2)) AS monetary
    FROM ops_sales
    GROUP BY client_id
)
