"""Sales reports by hour, day part, weekday, day, week and month.

The windows are intentionally unpartitioned. They run after aggregation, over one row per day,
month or second of the day, so their input does not grow with sales volume.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions import dates
from tillhouse.functions.money import safe_ratio, rounded_ratio
from tillhouse.functions.text import to_fixed_width
from tillhouse.plans.reports.totals import aggregate_sales
from tillhouse.schemas import MONEY
from tillhouse.sources.tables import Source, read_table

SALE_TIMESTAMP_COLUMN = "sale_date_time"


def hourly_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales count, revenue and mean basket value by hour of the day."""
    totals = aggregate_sales(
        read_table(spark, source, "ops_sales"),
        F.hour(SALE_TIMESTAMP_COLUMN).alias("hour"),
    )
    mean_basket = rounded_ratio("revenue", "sales_count", MONEY)
    return totals.select(
        "hour", "sales_count", "revenue", mean_basket.alias("mean_basket")
    )


def day_part_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales by day part: morning, afternoon, evening and night."""
    sales = read_table(spark, source, "ops_sales")
    return aggregate_sales(
        sales, dates.day_part(SALE_TIMESTAMP_COLUMN).alias("day_part")
    ).drop("total_quantity")


def weekday_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales count, revenue and mean basket value by day of the week."""
    weekday_number = dates.weekday_number(SALE_TIMESTAMP_COLUMN).alias(
        "day_of_week_num"
    )
    weekday_name = dates.weekday_name("day_of_week_num")
    return aggregate_sales(
        read_table(spark, source, "ops_sales"), weekday_number
    ).select(
        "day_of_week_num",
        weekday_name.alias("day_of_week"),
        to_fixed_width(weekday_name, max(map(len, dates.DAY_NAMES))).alias("day_label"),
        "sales_count",
        "revenue",
        "mean_basket",
    )


def weekly_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales count and revenue by week (Monday to Sunday)."""
    sales = read_table(spark, source, "ops_sales")
    weekly_totals = aggregate_sales(
        sales, dates.week_start(SALE_TIMESTAMP_COLUMN).alias("week_start")
    )
    return weekly_totals.select("week_start", "sales_count", "revenue")


def monthly_revenue_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return each month's revenue and the revenue of the previous month that had sales."""
    sales = read_table(spark, source, "ops_sales")
    return aggregate_sales(
        sales, dates.month_start(SALE_TIMESTAMP_COLUMN).alias("month_start")
    ).select(
        "month_start",
        F.year("month_start").alias("year"),
        F.month("month_start").alias("month"),
        "revenue",
        F.lag("revenue").over(Window.orderBy("month_start")).alias("previous_revenue"),
    )


def daily_sales_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily sales with a running count and a moving average of revenue.

    The average covers the last seven days that had sales.
    """
    sales = read_table(spark, source, "ops_sales")
    cumulative_window = Window.orderBy("sale_date")
    trailing_window = cumulative_window.rowsBetween(-6, 0)
    moving_avg = safe_ratio(
        F.sum("revenue").over(trailing_window), F.count("*").over(trailing_window)
    )
    return aggregate_sales(
        sales, F.to_date(SALE_TIMESTAMP_COLUMN).alias("sale_date")
    ).select(
        "sale_date",
        "sales_count",
        "revenue",
        F.sum("sales_count").over(cumulative_window).alias("running_count"),
        moving_avg.alias("moving_revenue"),
    )


def time_of_day_moving_average(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales counts per second of the day with a centered five-row moving average.

    Seconds without sales are excluded from the window.
    """
    sales = read_table(spark, source, "ops_sales")
    centered_window = Window.orderBy("clock").rowsBetween(-2, 2)
    return aggregate_sales(
        sales, dates.time_key(SALE_TIMESTAMP_COLUMN).alias("clock")
    ).select(
        dates.clock_from_key("clock").alias("time_key"),
        "sales_count",
        F.avg("sales_count").over(centered_window).alias("moving_count"),
    )
