"""Anomaly detection and forecasting on each region's daily revenue time series.

Each region's window partition holds one row per calendar day, regardless of sales volume.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import TOTAL_TYPE, safe_ratio
from tillhouse.plans.reports.totals import aggregate_sales
from tillhouse.sources.scratch import staged
from tillhouse.sources.tables import Source, read_table

DAYS_PER_WEEK = 7
MIN_TRAINING_DAYS = 2 * DAYS_PER_WEEK


def build_daily_series(sales_df: DataFrame) -> DataFrame:
    """Return daily revenue per region over the full sales date range, zero-filling missing days."""
    daily_df = aggregate_sales(
        sales_df, "region_id", F.to_date("sale_date_time").alias("sale_date")
    )
    daily_df = staged(daily_df.select("region_id", "sale_date", "revenue"))
    date_range_df = daily_df.agg(F.sequence(F.min("sale_date"), F.max("sale_date")))
    date_spine_df = (
        daily_df.select("region_id")
        .distinct()
        .withColumn("days", date_range_df.scalar())
        .select("region_id", F.explode("days").alias("sale_date"))
    )
    return date_spine_df.join(daily_df, ["region_id", "sale_date"], "left").select(
        "region_id",
        "sale_date",
        F.coalesce("revenue", F.lit(0)).cast(TOTAL_TYPE).alias("revenue"),
    )


def daily_revenue_anomalies(
    spark: SparkSession, source: Source, *, days: int = 28, deviations: int = 3
) -> DataFrame:
    """Flag revenue more than ``deviations`` standard deviations from the region's trailing mean.

    The comparison uses exact sums of squares, so rounding cannot cause false positives or false
    negatives after a period of constant revenue.
    """
    trailing_window = (
        Window.partitionBy("region_id").orderBy("sale_date").rowsBetween(-days, -1)
    )
    cents = (F.col("revenue") * 100).cast("decimal(20,0)")
    rolling_df = build_daily_series(read_table(spark, source, "ops_sales")).withColumns(
        {
            "seen": F.count("*").over(trailing_window),
            "sum": F.sum(cents).over(trailing_window),
            "squares": F.sum(cents * cents).over(trailing_window),
        }
    )
    # The variance is scaled by days * (days - 1), and the deviation from the mean by days.
    scaled_variance = F.col("squares") * days - F.col("sum") * F.col("sum")
    scaled_deviation = cents * days - F.col("sum")
    return rolling_df.filter(F.col("seen") == days).select(
        "region_id",
        "sale_date",
        "revenue",
        safe_ratio("sum", F.lit(100 * days)).alias("baseline_mean"),
        (F.sqrt(safe_ratio(scaled_variance, F.lit(days * (days - 1)))) / 100).alias(
            "baseline_stddev"
        ),
        (
            scaled_deviation * scaled_deviation * (days - 1)
            > scaled_variance * (days * deviations**2)
        ).alias("is_anomaly"),
    )


def region_revenue_forecast(
    spark: SparkSession, source: Source, *, weeks: int = 4
) -> DataFrame:
    """Forecast each region's daily revenue using per-weekday intercepts and a shared linear trend.

    The least-squares fit has a closed form: the trend is the pooled within-weekday slope, and each
    weekday's line passes through its means. Less than two weeks of history yields no forecast.
    """
    series_df = build_daily_series(read_table(spark, source, "ops_sales"))
    epoch_day = F.unix_date("sale_date")
    revenue = F.col("revenue").cast("double")
    weekday_stats_df = series_df.groupBy("region_id", F.weekday("sale_date")).agg(
        F.count("*").alias("days"),
        F.max("sale_date").alias("last_date"),
        F.avg(epoch_day).alias("mean_day"),
        F.avg(revenue).alias("mean_revenue"),
        F.regr_sxy(revenue, epoch_day).alias("covariation"),
        F.regr_sxx(revenue, epoch_day).alias("variation"),
    )
    region_window = Window.partitionBy("region_id")
    slope = safe_ratio(
        F.sum("covariation").over(region_window), F.sum("variation").over(region_window)
    )
    fitted_df = (
        weekday_stats_df.withColumn("daily_trend", slope)
        .withColumn("training_days", F.sum("days").over(region_window).cast("int"))
        .filter(F.col("training_days") >= MIN_TRAINING_DAYS)
    )
    forecast_dates = F.array(
        *[F.date_add("last_date", DAYS_PER_WEEK * week) for week in range(1, weeks + 1)]
    )
    days_from_mean = F.unix_date("forecast_date") - F.col("mean_day")
    return fitted_df.withColumn("forecast_date", F.explode(forecast_dates)).select(
        "region_id",
        "forecast_date",
        (F.col("mean_revenue") + F.col("daily_trend") * days_from_mean).alias(
            "predicted_revenue"
        ),
        "daily_trend",
        "training_days",
    )
