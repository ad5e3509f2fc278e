SELECT client_id, count(*) AS checkouts, min(sale_date_time) AS first_checkout,
       max(sale_date_time) AS last_checkout, avg(gap) / 1e6 AS mean_gap_seconds,
       median(gap) / 1e6 AS median_gap_seconds, max(gap) / 1e6 AS max_gap_seconds
FROM (
    SELECT *, epoch_us(sale_date_time) - epoch_us(lag(sale_date_time) OVER visits) AS gap
    FROM (SELECT DISTINCT client_id, sale_date_time FROM ops_sales)
    WINDOW visits AS (PARTITION BY client_id ORDER BY sale_date_time)
)
GROUP BY client_id
