"""Approximate dashboard metrics that shuffle fixed-size sketches per group instead of sales."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.common import task_group_id
from tillhouse.functions.dates import month_start
from tillhouse.functions.money import from_cents, to_cents
from tillhouse.operators.dedup import top_n_per_key
from tillhouse.schemas import MONEY
from tillhouse.sources.tables import Source, read_table

# 2^14 registers give a standard error of 0.8% and near-exact counts at low cardinality.
HLL_BITS = 14

PERCENTILES = [25, 50, 75, 90, 99]

# A KLL sketch of this size has a normalized rank error of at most about 0.1%.
QUANTILE_SKETCH_SIZE = 3200

BEST_SELLER_SHARE = 0.01
TRACKED_PRODUCTS = 3000
LISTED_PRODUCTS = 1500


def approx_active_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct customers per month and region, per month, and overall.

    HLL sketches are built once per task group, then merged to produce the rollup totals.
    """
    sketches = (
        read_table(spark, source, "ops_sales")
        .groupBy(
            month_start("sale_date_time").alias("month"), "region_id", task_group_id()
        )
        .agg(
            F.count("*").alias("sales"),
            F.hll_sketch_agg("client_id", HLL_BITS).alias("buyers"),
        )
        .groupBy("month", "region_id")
        .agg(F.sum("sales").alias("sales"), F.hll_union_agg("buyers").alias("buyers"))
    )
    return sketches.rollup("month", "region_id").agg(
        F.sum("sales").alias("sales_count"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_customers"),
    )


def approx_basket_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate sale amount quartiles and upper percentiles per region, without interpolation."""
    sketches = (
        read_table(spark, source, "ops_sales")
        .groupBy("region_id", task_group_id())
        .agg(
            F.kll_sketch_agg_bigint(
                to_cents("total_amount"), QUANTILE_SKETCH_SIZE
            ).alias("cents")
        )
        .groupBy("region_id")
        .agg(F.kll_merge_agg_bigint("cents").alias("cents"))
    )
    probabilities = F.lit([percentile / 100 for percentile in PERCENTILES])
    quantiles = sketches.select(
        "region_id",
        F.kll_sketch_get_n_bigint("cents").alias("sales_count"),
        F.posexplode(F.kll_sketch_get_quantile_bigint("cents", probabilities)).alias(
            "index", "amount"
        ),
    )
    return quantiles.select(
        "region_id",
        F.get(F.lit(PERCENTILES), "index").alias("percentile"),
        "sales_count",
        from_cents("amount").cast(MONEY).alias("amount"),
    )


def approx_best_sellers(spark: SparkSession, source: Source) -> DataFrame:
    """Return every product with over 1% of a month's sales, and none with under 0.5%.

    Top-k sketches are merged within each task group, then their counts are summed by product. A
    sketch's count error and the count of any product it omits are each under 0.1% of its rows. The
    total error is therefore under 0.2%, so the midpoint threshold of 0.75% satisfies both bounds.
    """
    top_k = F.expr(f"approx_top_k(product_id, {LISTED_PRODUCTS}, {TRACKED_PRODUCTS})")
    total_entry = F.expr("array(struct(bigint(NULL) AS item, count(*) AS count))")
    counts = (
        read_table(spark, source, "ops_sales")
        .groupBy(month_start("sale_date_time").alias("month"), task_group_id())
        .agg(F.concat(top_k, total_entry).alias("counts"))
        .select("month", F.inline("counts").alias("product_id", "count"))
        .groupBy("month", "product_id")
        .agg(F.sum("count").alias("approx_sales"))
    )
    # The row with a null product_id holds the monthly total, so it is always in the top N.
    top_counts = top_n_per_key(
        counts, ["month"], [F.desc("approx_sales")], int(2 / BEST_SELLER_SHARE)
    )
    monthly_total = F.max(F.when(F.isnull("product_id"), F.col("approx_sales")))
    return (
        top_counts.withColumn(
            "month_sales", monthly_total.over(Window.partitionBy("month"))
        )
        .filter(F.isnotnull("product_id"))
        .filter(F.col("approx_sales") > F.col("month_sales") * 0.75 * BEST_SELLER_SHARE)
        .select("month", "product_id", "month_sales", "approx_sales")
    )
