SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC, region_id) AS INTEGER) AS position,
       CASE WHEN sum(revenue) OVER () > 0 THEN 100 * revenue / sum(revenue) OVER () ELSE 0 END
           AS revenue_pct,
       100 * sales_count / sum(sales_count) OVER () AS sales_pct,
       CASE WHEN revenue > 0.4 * sum(revenue) OVER () THEN 'leader'
            WHEN revenue > 0.25 * sum(revenue) OVER () THEN 'performing'
            ELSE 'to_develop' END AS performance_class,
       CASE WHEN 10 * revenue * sum(sales_count) OVER () > 11 * sales_count * sum(revenue) OVER ()
            THEN 'premium'
            WHEN 10 * revenue * sum(sales_count) OVER () < 9 * sales_count * sum(revenue) OVER ()
            THEN 'upsell'
            ELSE 'balanced' END AS basket_class
FROM region_totals
