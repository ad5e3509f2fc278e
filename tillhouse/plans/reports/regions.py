"""Sales reports by region. Share and rank windows run over only one row per region."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillhouse.functions.money import percent, safe_ratio, rounded_ratio
from tillhouse.functions.text import to_fixed_width, normalized
from tillhouse.operators.joins import join_lookups
from tillhouse.operators.ranking import count_below
from tillhouse.plans.reports.totals import (
    quantity_overflows,
    roll_up_totals,
    aggregate_sales,
)
from tillhouse.run import Run
from tillhouse.schemas import MONEY
from tillhouse.sources.tables import Source, read_table

# Default name and code for sales without a known region.
UNKNOWN_REGION_LABELS = {"region_name": "Non défini", "region_code": "N/A"}

# Share of total revenue that a region must exceed for each performance class.
LEADER_SHARE = Decimal("0.4")
PERFORMING_SHARE = Decimal("0.25")

# Ratio of regional to overall mean basket: premium above the first, upsell below the second.
PREMIUM_BASKET_RATIO = Decimal("1.1")
UPSELL_BASKET_RATIO = Decimal("0.9")

BAR_CHAR = "█"
BAR_WIDTH = 50
LABEL_WIDTH = 15

LABEL_COLUMNS = ["region_id", "region_name", "region_code"]


def normalize_region_labels(regions: DataFrame) -> DataFrame:
    """Return each region's id with its normalized name and code."""
    return regions.select(
        "region_id", *[normalized(name).alias(name) for name in UNKNOWN_REGION_LABELS]
    )


def with_region_labels(totals: DataFrame, regions: DataFrame) -> DataFrame:
    """Add each region's name and code. Unmatched regions get the default labels and a null id."""
    lookup = normalize_region_labels(regions).withColumn("known_id", F.col("region_id"))
    labelled = totals.join(lookup, "region_id", "left").fillna(UNKNOWN_REGION_LABELS)
    return labelled.withColumn("region_id", F.col("known_id")).drop("known_id")


def _aggregate_known_regions(spark: SparkSession, source: Source) -> DataFrame:
    totals = aggregate_sales(read_table(spark, source, "ops_sales"), "region_id")
    return totals.join(
        normalize_region_labels(read_table(spark, source, "ops_regions")), "region_id"
    )


def _aggregate_all_regions(spark: SparkSession, source: Source) -> DataFrame:
    totals = aggregate_sales(read_table(spark, source, "ops_sales"), "region_id")
    return roll_up_totals(
        with_region_labels(totals, read_table(spark, source, "ops_regions")),
        *LABEL_COLUMNS,
    )


def _sort_by_revenue_desc(regions: DataFrame) -> DataFrame:
    return regions.orderBy(F.desc("revenue"), F.asc_nulls_last("region_id"))


def _grand_total(measure: str) -> Column:
    return F.sum(measure).over(Window.partitionBy())


def _share_columns() -> list[Column]:
    return [
        F.when(_grand_total(measure) > 0, percent(measure, _grand_total(measure)))
        .otherwise(0)
        .alias(name)
        for name, measure in {
            "revenue_pct": "revenue",
            "sales_pct": "sales_count",
        }.items()
    ]


def region_sales_report(
    spark: SparkSession, source: Source, run: Run | None = None
) -> DataFrame:
    """Report sales and share of total by region, with one row for sales without a known region."""
    report = _aggregate_all_regions(spark, source).select(
        *LABEL_COLUMNS,
        "sales_count",
        "revenue",
        "mean_basket",
        "total_quantity",
        *_share_columns(),
    )
    run = run or Run.start(spark)
    return run.report(
        "region_sales", _sort_by_revenue_desc(report), failed=quantity_overflows()
    )


def region_sales_by_id(spark: SparkSession, source: Source) -> DataFrame:
    """List sales totals by region id, including unused and unknown ids, to verify a region change."""
    totals = aggregate_sales(read_table(spark, source, "ops_sales"), "region_id")
    listing = read_table(spark, source, "ops_regions").join(totals, "region_id", "full")
    return (
        listing.select(*LABEL_COLUMNS, "sales_count", "revenue")
        .fillna(0)
        .orderBy("region_id")
    )


def region_scorecard(
    spark: SparkSession, source: Source, run: Run | None = None
) -> DataFrame:
    """Rank the regions and classify each by revenue share and mean basket."""
    totals = (
        read_table(spark, source, "ops_sales")
        .groupBy("region_id")
        .agg(
            F.count("*").alias("sales_count"),
            F.sum("total_amount").alias("revenue"),
            F.sum("quantity").alias("total_quantity"),
            F.to_date(F.min("sale_date_time")).alias("first_sale"),
            F.to_date(F.max("sale_date_time")).alias("last_sale"),
        )
        .join(
            normalize_region_labels(read_table(spark, source, "ops_regions")),
            "region_id",
        )
    )
    revenue = F.col("revenue")
    performance_class = (
        F.when(revenue > _grand_total("revenue") * LEADER_SHARE, "leader")
        .when(revenue > _grand_total("revenue") * PERFORMING_SHARE, "performing")
        .otherwise("to_develop")
    )
    # Cross-multiply to compare the regional and overall mean baskets without rounding error.
    regional = revenue * _grand_total("sales_count")
    overall = _grand_total("revenue") * F.col("sales_count")
    basket_class = (
        F.when(regional > overall * PREMIUM_BASKET_RATIO, "premium")
        .when(regional < overall * UPSELL_BASKET_RATIO, "upsell")
        .otherwise("balanced")
    )
    report = totals.select(
        *LABEL_COLUMNS,
        "sales_count",
        "revenue",
        safe_ratio("revenue", "sales_count").alias("mean_basket"),
        "total_quantity",
        "first_sale",
        "last_sale",
        F.row_number()
        .over(Window.orderBy(F.desc("revenue"), "region_id"))
        .alias("position"),
        *_share_columns(),
        performance_class.alias("performance_class"),
        basket_class.alias("basket_class"),
    )
    return (run or Run.start(spark)).report("region_scorecard", report)


def region_revenue_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return each region's rounded revenue share. The denominator includes sales without a region."""
    share = rounded_ratio(
        F.col("revenue") * 100, _grand_total("revenue"), DecimalType(20, 1)
    )
    shares = _aggregate_all_regions(spark, source).select(
        *LABEL_COLUMNS,
        "sales_count",
        "revenue",
        rounded_ratio("revenue", "sales_count", MONEY).alias("mean_basket"),
        share.alias("revenue_pct"),
    )
    return _sort_by_revenue_desc(shares.filter(F.isnotnull("region_id")))


def region_best_worst_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Return the best and worst regions by revenue and the gap between them.

    The result is empty if fewer than two regions have sales.
    """
    output_cols = ["region_id", "region_name", "revenue", "mean_basket"]
    sort_key = F.struct(-F.col("revenue"), "region_id")
    extremes = _aggregate_known_regions(spark, source).agg(
        F.min_by(F.struct(*output_cols), sort_key).alias("best"),
        F.max_by(F.struct(*output_cols), sort_key).alias("worst"),
    )
    revenue_gap = F.col("best.revenue") - F.col("worst.revenue")
    return extremes.filter("best.region_id <> worst.region_id").select(
        *[
            F.col(f"{prefix}.{name}").alias(f"{prefix}_{name}")
            for prefix in extremes.columns
            for name in output_cols
        ],
        percent(revenue_gap, "worst.revenue").alias("gap_pct"),
    )


def region_revenue_bars(spark: SparkSession, source: Source) -> DataFrame:
    """Build a text bar chart of revenue by region, scaled to the highest revenue."""
    bar_length = F.expr(
        f"CASE WHEN revenue > 0 THEN int({BAR_WIDTH} * revenue div best) ELSE 0 END"
    )
    max_revenue = F.max("revenue").over(Window.partitionBy())
    return _sort_by_revenue_desc(
        _aggregate_known_regions(spark, source).withColumn("best", max_revenue)
    ).select(
        "region_id",
        to_fixed_width("region_name", LABEL_WIDTH).alias("label"),
        "revenue",
        bar_length.alias("bar_length"),
        F.repeat(F.lit(BAR_CHAR), bar_length).alias("bar"),
    )


def region_daily_sales(
    spark: SparkSession, source: Source, run: Run | None = None
) -> DataFrame:
    """Save daily sales and revenue by region, and report the date range and region count."""
    run = run or Run.start(spark)
    sales = read_table(spark, source, "ops_sales")
    daily = aggregate_sales(
        sales, F.to_date("sale_date_time").alias("sale_date"), "region_id"
    )
    keys = ["sale_date", "region_id", "region_name"]
    series = roll_up_totals(
        with_region_labels(daily, read_table(spark, source, "ops_regions")), *keys
    )
    series = series.select(*keys, "sales_count", "revenue").orderBy(
        "sale_date", "region_name"
    )
    series = run.warehouse.save("summary/region_daily_sales", series)
    coverage = series.agg(
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        F.count_distinct(F.struct("region_id")).alias("regions"),
    )
    run.report("region_daily_coverage", coverage)
    return series


def sale_region_listing(
    spark: SparkSession, source: Source, run: Run | None = None
) -> DataFrame:
    """Export every sale with its region, numbered and written in order of sale id."""
    warehouse = (run or Run.start(spark)).warehouse
    sales = read_table(spark, source, "ops_sales").select(
        "sale_id", "region_id", "total_amount"
    )
    regions = read_table(spark, source, "ops_regions").select(
        "region_id", "region_name"
    )
    enriched_sales = join_lookups(sales, {"region_id": regions}, row_id="sale_id")
    listing = count_below(
        enriched_sales, "sale_id", {"earlier": F.col("sale_id")}
    ).select(
        "sale_id",
        (F.col("earlier") + 1).alias("position"),
        "region_id",
        "region_name",
        "total_amount",
    )
    return warehouse.save("worklists/sale_regions", listing)
