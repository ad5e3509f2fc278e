"""The sales cube over month, region, category and payment method."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import from_cents, to_cents
from tillhouse.operators.joins import join_lookups
from tillhouse.plans.loads.facts import get_first_payment_methods
from tillhouse.plans.reports.totals import MEASURES
from tillhouse.run import Run
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.tables import Source, read_table

# The bit that each dimension sets in the ``level`` grouping ID when it is rolled up.
GROUPING_BITS = {"month": 8, "region_id": 4, "category_id": 2, "payment_method": 1}


def sales_cube(
    spark: SparkSession, source: Source, run: Run | None = None
) -> DataFrame:
    """Save sales and exact distinct customer counts for all 16 grouping sets of the cube.

    A plain ``cube`` with a distinct count shuffles every sale 16 times. Instead, sales are
    pre-aggregated and repartitioned by client once, with rows per client bounded by the cube size.
    The grouping sets are then expanded and aggregated within each partition, so only the cube's
    cells are shuffled again.
    """
    warehouse = (run or Run.start(spark)).warehouse
    categories = read_table(spark, source, "ops_products").select(
        "product_id", "category_id"
    )
    payment_methods = get_first_payment_methods(
        read_table(spark, source, "ops_payments")
    )
    sales = (
        join_lookups(
            read_table(spark, source, "ops_sales"),
            {"product_id": categories},
            row_id="sale_id",
        )
        .join(payment_methods, "sale_id", "left")
        .withColumn("month", month_start("sale_date_time"))
    )
    client_totals = sales.groupBy("client_id", *GROUPING_BITS).agg(
        F.count("*").alias("sales_count"),
        F.sum("quantity").alias("total_quantity"),
        F.sum(to_cents("total_amount")).alias("revenue"),
    )
    grouping_ids = F.sequence(F.lit(0), F.lit(sum(GROUPING_BITS.values())))
    dimension_exprs = [
        f"if(level & {bit} = 0, {name}, NULL) AS {name}"
        for name, bit in GROUPING_BITS.items()
    ]
    sum_exprs = [F.sum(name).alias(name) for name in MEASURES]
    cube = (
        client_totals.repartition(get_shuffle_partitions(spark), "client_id")
        .withColumn("level", F.explode(grouping_ids))
        .selectExpr("client_id", "level", *dimension_exprs, *MEASURES)
        .groupBy("client_id", "level", *GROUPING_BITS)
        .agg(*sum_exprs)
        .groupBy("level", *GROUPING_BITS)
        .agg(*sum_exprs, F.count("*").alias("customers"))
        .withColumn("revenue", from_cents("revenue"))
    )
    return warehouse.save("summary/sales_cube", cube)
