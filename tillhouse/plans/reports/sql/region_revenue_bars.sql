SELECT *, repeat('█', bar_length) AS bar
FROM (
    SELECT region_id, rpad(region_name, 15, ' ') AS label, revenue,
           CASE WHEN revenue > 0
                THEN (revenue * 5000)::HUGEINT // (max(revenue) OVER () * 100)::HUGEINT
                ELSE 0 END::INTEGER AS bar_length
    FROM region_totals
)
