"""Promotion reports: revenue allocation and sales lift."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import from_cents, safe_ratio, to_cents
from tillhouse.operators.figures import union_tables
from tillhouse.operators.joins import join_lookups
from tillhouse.sources.scratch import staged
from tillhouse.sources.tables import Source, read_table

# Allocations are expressed in basis points (hundredths of a percent).
TOTAL_BASIS_POINTS = 10_000


def promotion_revenue_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate each product's revenue to the promotions active on the sale date.

    Each promotion receives its ``allocation_pct`` of the day's revenue; if the active allocations
    exceed 100%, revenue is split pro rata. Unallocated revenue goes to the row with a null
    promotion, so the output reconciles with total revenue to the cent.
    """
    promotions = read_table(spark, source, "promotions")
    bridge = read_table(spark, source, "product_promotions").filter(
        "allocation_pct > 0"
    )
    weights = (
        join_lookups(
            bridge, {"promotion_id": promotions.drop("promotion_name")}, "inner"
        )
        .withColumnRenamed("product_id", "promoted_id")
        .withColumn("claim", (F.col("allocation_pct") * 100).cast("int"))
    )
    daily = _aggregate_daily_sales(spark, source)
    join_condition = F.expr(
        "product_id = promoted_id AND day BETWEEN start_date AND nvl(end_date, day)"
    )
    allocations = _allocate_cents(daily.join(weights, join_condition, "left"))
    return (
        allocations.groupBy("product_id", "promotion_id")
        .agg(F.sum("credit").alias("credit"))
        .groupBy("promotion_id")
        .agg(
            F.count("*").alias("products_sold"),
            from_cents(F.sum("credit")).alias("allocated_revenue"),
        )
        .join(promotions, "promotion_id", "left")
        .select("promotion_id", "promotion_name", "products_sold", "allocated_revenue")
    )


def promotion_sales_lift(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each promotion's lift over an equal-length prior period, with other sales as control.

    Promotions are excluded if they have not started or their baseline predates the first sale.
    """
    daily = staged(_aggregate_daily_sales(spark, source))
    min_date, max_date = (
        F.lit(day).cast("date") for day in daily.agg(F.min("day"), F.max("day")).first()
    )
    start, days = F.col("start_date"), F.col("days")
    periods = (
        read_table(spark, source, "promotions")
        .withColumn("days", F.date_diff(F.least("end_date", max_date), start) + 1)
        .filter((days > 0) & (start - days >= min_date))
        .select(
            "promotion_id",
            "days",
            F.array(start - days, start, start + days).alias("edges"),
        )
    )
    products = read_table(spark, source, "ops_products").select("product_id")
    bridge = read_table(spark, source, "product_promotions")
    bridge = join_lookups(
        bridge, {"product_id": products, "promotion_id": periods}, "inner"
    )
    promoted_totals = _compute_period_totals(bridge, daily, "product_id")
    shop_totals = _compute_period_totals(periods, daily).selectExpr(
        "promotion_id", "cents_before AS shop_before", "cents_during AS shop_during"
    )
    before = F.col("cents_before")
    during = F.col("cents_during")
    control_before = F.col("shop_before") - before
    control_during = F.col("shop_during") - during
    return (
        periods.join(shop_totals, "promotion_id")
        .join(promoted_totals, "promotion_id", "left")
        .fillna(0)
        .select(
            "promotion_id",
            "days",
            "sales_before",
            from_cents(before).alias("revenue_before"),
            "sales_during",
            from_cents(during).alias("revenue_during"),
            F.when(before > 0, safe_ratio(during, before)).alias("lift"),
            F.when(
                control_before > 0, safe_ratio(control_during, control_before)
            ).alias("control_lift"),
        )
    )


def _aggregate_daily_sales(spark: SparkSession, source: Source) -> DataFrame:
    return (
        read_table(spark, source, "ops_sales")
        .groupBy("product_id", F.to_date("sale_date_time").alias("day"))
        .agg(
            F.count("*").alias("sales"), F.sum(to_cents("total_amount")).alias("cents")
        )
    )


def _compute_period_totals(
    periods: DataFrame, daily: DataFrame, *keys: str
) -> DataFrame:
    """Compute sales and cents before and during each promotion as differences of running totals.

    Each period needs only three boundary rows regardless of its length, and window partition
    size is bounded by the number of calendar days.
    """
    boundaries = periods.select(
        "promotion_id", *keys, F.posexplode("edges").alias("edge", "day")
    )
    measures = ["sales", "cents"]
    daily_keys = [*keys, "day"]
    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_totals = (
        union_tables([daily, boundaries.select(*daily_keys, "edge")])
        .groupBy(*daily_keys)
        .agg(
            F.count("edge").alias("asked"),
            *[F.sum(name).alias(name) for name in measures],
        )
        .withColumns(
            {
                name: F.zeroifnull(F.sum(name).over(prior_days_window))
                for name in measures
            }
        )
        .filter("asked > 0")
    )

    def running_total_at(index: int, measure: str) -> Column:
        return F.sum(F.when(F.col("edge") == index, F.col(measure)))

    period_aggs = [
        (running_total_at(index + 1, name) - running_total_at(index, name)).alias(
            f"{name}_{period}"
        )
        for index, period in enumerate(["before", "during"])
        for name in measures
    ]
    return (
        boundaries.join(running_totals, daily_keys)
        .groupBy("promotion_id")
        .agg(*period_aggs)
    )


def _allocate_cents(weighted_sales: DataFrame) -> DataFrame:
    """Allocate each product's daily revenue by cumulative weight, so rounding loses no cents."""
    product_day_window = Window.partitionBy("product_id", "day")
    weight = F.coalesce("claim", F.lit(0))
    cumulative = weighted_sales.withColumns(
        {
            "through": F.sum(weight).over(product_day_window.orderBy("promotion_id")),
            "claimed": F.sum(weight).over(product_day_window),
        }
    )

    def prorate(weight_sql: str) -> Column:
        return F.expr(
            f"cents * ({weight_sql}) div greatest(claimed, {TOTAL_BASIS_POINTS})"
        )

    allocated = F.struct(
        "promotion_id",
        (prorate("through") - prorate("through - claim")).alias("credit"),
    )
    remainder = F.struct(
        F.lit(None).alias("promotion_id"),
        (F.col("cents") - prorate("through")).alias("credit"),
    )
    has_remainder = F.expr(f"through = claimed AND claimed < {TOTAL_BASIS_POINTS}")
    allocations = F.array(allocated, F.when(has_remainder, remainder))
    return cumulative.select("product_id", F.inline(allocations)).filter(
        F.isnotnull("credit")
    )
