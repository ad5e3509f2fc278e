WITH centred AS (
    SELECT *, sale_date - DATE '2000-01-01' AS day, day - avg(day) OVER same_weekday AS offset_days,
           avg(revenue) OVER same_weekday AS level
    FROM region_days
    WINDOW same_weekday AS (PARTITION BY region_id, isodow(sale_date))
),
last_week AS (
    SELECT *, regr_slope(revenue - level, offset_days) OVER region AS daily_trend,
           CAST(count(*) OVER region AS INTEGER) AS training_days
    FROM centred
    WINDOW region AS (PARTITION BY region_id)
    QUALIFY day > max(day) OVER region - 7 AND training_days >= 14
)
SELECT region_id, sale_date + ahead AS forecast_date,
       level + daily_trend * (offset_days + ahead) AS predicted_revenue, daily_trend, training_days
FROM (SELECT *, unnest([7, 14, 21, 28]) AS ahead FROM last_week)
