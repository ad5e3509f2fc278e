SELECT region_id, region_name, region_code, sales_count, revenue,
       CAST(sign(revenue) * ((CAST(abs(revenue) * 200 AS HUGEINT) + sales_count)
            // (2 * sales_count)) * 0.01 AS DECIMAL(10, 2)) AS mean_basket,
       CAST(sign(revenue) * sign(cents) * ((CAST(abs(revenue) * 200000 AS HUGEINT) + abs(cents))
            // nullif(2 * abs(cents), 0)) * 0.1 AS DECIMAL(20, 1)) AS revenue_pct
FROM (
    SELECT *, (SELECT CAST(sum(total_amount) * 100 AS HUGEINT) FROM ops_sales) AS cents
    FROM region_totals
)
