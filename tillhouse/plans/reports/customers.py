"""Customer reports: revenue, purchase frequency, payment preferences and sign-up cohorts."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse import defaults
from tillhouse.functions.dates import month_start
from tillhouse.functions.money import safe_ratio, total
from tillhouse.functions.text import full_name, is_blank, normalized
from tillhouse.operators.joins import join_lookups
from tillhouse.operators.ranking import count_below
from tillhouse.plans.reports.regions import normalize_region_labels
from tillhouse.plans.reports.totals import aggregate_sales
from tillhouse.sources.scratch import staged
from tillhouse.sources.tables import Source, read_table

SCORE_LEVELS = 5


def compute_customer_rfm(sales: DataFrame, today: date) -> DataFrame:
    """Compute each customer's days since last purchase, purchase count and total spend."""
    return sales.groupBy("client_id").agg(
        F.date_diff(F.lit(today), F.to_date(F.max("sale_date_time"))).alias(
            "recency_days"
        ),
        F.count("*").alias("frequency"),
        F.sum("total_amount").alias("monetary"),
    )


def customer_revenue_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Rank customers by revenue. Ties share a rank and leave a gap, as in SQL ``RANK``."""
    totals = aggregate_sales(read_table(spark, source, "ops_sales"), "client_id")
    customers = totals.join(
        read_table(spark, source, "ops_clients"), "client_id"
    ).select(
        "client_id",
        full_name("first_name", "last_name").alias("full_name"),
        F.col("sales_count").alias("purchase_count"),
        "revenue",
    )
    ranked = count_below(staged(customers), "client_id", {"ahead": -F.col("revenue")})
    return ranked.select(*customers.columns, (F.col("ahead") + 1).alias("revenue_rank"))


def customer_rfm_scores(
    spark: SparkSession, source: Source, *, today: date = defaults.TODAY
) -> DataFrame:
    """Assign RFM scores from 1 to 5, based on the fraction of customers with a worse value."""
    rfm = staged(compute_customer_rfm(read_table(spark, source, "ops_sales"), today))
    measures = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    customer_count = max(rfm.count(), 1)
    scores = {
        name: F.expr(f"int(1 + {SCORE_LEVELS} * {name} div {customer_count})")
        for name in measures
    }
    return count_below(rfm, "client_id", measures).withColumns(scores)


def customer_payment_preference(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's most used payment method, breaking ties lexicographically."""
    method_counts = (
        read_table(spark, source, "ops_payments")
        .filter(~is_blank("method"))
        .groupBy("client_id", normalized("method").alias("method"))
        .agg(F.count("*").alias("uses"))
    )
    return method_counts.groupBy("client_id").agg(
        F.sum("uses").alias("payment_count"),
        F.count("*").alias("methods_used"),
        F.min_by("method", F.struct(-F.col("uses"), "method")).alias(
            "preferred_method"
        ),
        F.max("uses").alias("preferred_count"),
        safe_ratio(F.max("uses"), F.sum("uses")).alias("preferred_share"),
    )


def customer_purchase_frequency(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact mean, median and maximum time between each customer's checkouts."""
    gap_counts = _count_checkout_gaps(read_table(spark, source, "ops_sales"))
    client_window = Window.partitionBy("client_id")
    cumulative_counts = gap_counts.withColumns(
        {
            "up_to": F.sum("checkouts").over(
                client_window.orderBy(F.asc_nulls_last("gap"))
            ),
            "gaps": F.sum("checkouts").over(client_window) - 1,
        }
    )
    lower_median = F.min(F.when(F.expr("2 * up_to >= gaps"), F.col("gap")))
    upper_median = F.min(F.when(F.expr("2 * up_to > gaps"), F.col("gap")))
    return cumulative_counts.groupBy("client_id").agg(
        F.sum("checkouts").alias("checkouts"),
        F.min("first").alias("first_checkout"),
        F.max("last").alias("last_checkout"),
        safe_ratio(_to_seconds(F.max("last") - F.min("first")), F.max("gaps")).alias(
            "mean_gap_seconds"
        ),
        (_to_seconds(lower_median + upper_median) / 2).alias("median_gap_seconds"),
        _to_seconds(F.max("gap")).alias("max_gap_seconds"),
    )


def _count_checkout_gaps(sales: DataFrame) -> DataFrame:
    """Count checkouts by client, day and gap since the previous one (null for a client's first).

    Partitioning the window by client and day mitigates skew from the guest account. A day's gaps
    sum to under 24 hours, so it has at most about 400 distinct whole-second gaps. This bounds the
    rows shuffled into the per-client window that fills in the gaps between days.
    """
    checkouts = sales.select(
        "client_id", F.col("sale_date_time").alias("at")
    ).distinct()
    daily_window = Window.partitionBy("client_id", "day").orderBy("at")
    gap_counts = (
        checkouts.withColumn("day", F.to_date("at"))
        .withColumn("gap", F.col("at") - F.lag("at").over(daily_window))
        .groupBy("client_id", "day", "gap")
        .agg(
            F.count("*").alias("checkouts"),
            F.min("at").alias("first"),
            F.max("at").alias("last"),
        )
    )
    preceding_window = (
        Window.partitionBy("client_id")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cross_day_gap = F.col("first") - F.max("last").over(preceding_window)
    return gap_counts.withColumn("gap", F.coalesce("gap", cross_day_gap))


def _to_seconds(interval: Column) -> Column:
    return interval.cast("decimal(20,6)").cast("double")


def _read_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    clients = read_table(spark, source, "ops_clients")
    return clients.select("client_id", month_start("created_at").alias("cohort_month"))


def _aggregate_active_customers(client_totals: DataFrame, *keys: str) -> DataFrame:
    """Count customers and sum revenue by ``keys``. Expects at most one row per client and group."""
    return client_totals.groupBy(*keys).agg(
        F.count("*").alias("active_customers"), total("revenue").alias("revenue")
    )


def signup_cohort_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate active customers and revenue by sign-up month."""
    totals = aggregate_sales(read_table(spark, source, "ops_sales"), "client_id")
    return _aggregate_active_customers(
        totals.join(_read_cohorts(spark, source), "client_id"), "cohort_month"
    )


def region_signup_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate active customers and revenue by sale region and sign-up month."""
    regions = normalize_region_labels(read_table(spark, source, "ops_regions"))
    sales = read_table(spark, source, "ops_sales").drop(
        "sale_id", "product_id", "sale_date_time"
    )
    sales = join_lookups(sales, {"region_id": regions.select("region_id")}, "semi")
    totals = aggregate_sales(sales, "client_id", "region_id").join(
        _read_cohorts(spark, source), "client_id"
    )
    return (
        _aggregate_active_customers(totals, "region_id", "cohort_month")
        .join(regions, "region_id")
        .select(
            "region_id", "cohort_month", "region_name", "active_customers", "revenue"
        )
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the fraction of each cohort that buys in each month, from its sign-up month on."""
    cohorts = _read_cohorts(spark, source)
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    sales = read_table(spark, source, "ops_sales")
    monthly_totals = (
        aggregate_sales(
            sales, "client_id", month_start("sale_date_time").alias("month")
        )
        .join(cohorts, "client_id")
        .withColumn(
            "month_offset", F.months_between("month", "cohort_month").cast("int")
        )
        .filter("month >= cohort_month")
    )
    return (
        _aggregate_active_customers(monthly_totals, "cohort_month", "month_offset")
        .join(cohort_sizes, "cohort_month")
        .select(
            "cohort_month",
            "month_offset",
            "cohort_size",
            "active_customers",
            safe_ratio("active_customers", "cohort_size").alias("retention"),
            "revenue",
        )
    )
