SELECT *, abs(revenue - baseline_mean) > 3 * baseline_stddev + 1e-9 AS is_anomaly
FROM (
    SELECT *, avg(revenue) OVER baseline AS baseline_mean,
           stddev_samp(revenue) OVER baseline AS baseline_stddev
    FROM region_days
    WINDOW baseline AS (
        PARTITION BY region_id ORDER BY sale_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER baseline = 28
)
