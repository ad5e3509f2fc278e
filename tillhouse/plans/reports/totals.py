"""Measures shared by all sales reports. Product returns count as sales and keep their sign."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.common import ColumnOrName
from tillhouse.functions.money import safe_ratio, total
from tillhouse.schemas import BIGINT

MEASURES = ["sales_count", "total_quantity", "revenue"]


def aggregate_sales(sales: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Compute the measures and ``mean_basket`` per key. Spark prunes any that are not selected."""
    is_bigint = sales.schema["quantity"].dataType == BIGINT
    totals = sales.groupBy(*keys).agg(
        F.count("*").alias("sales_count"),
        (_overflow_safe_sum if is_bigint else F.sum)("quantity").alias(
            "total_quantity"
        ),
        F.sum("total_amount").alias("revenue"),
    )
    return totals.withColumn("mean_basket", safe_ratio("revenue", "sales_count"))


def roll_up_totals(
    totals: DataFrame, *keys: ColumnOrName, **extra_aggs: Column
) -> DataFrame:
    """Roll up the output of ``aggregate_sales`` to a coarser grain, with any extra aggregates."""
    totals = totals.groupBy(*keys).agg(
        F.sum("sales_count").alias("sales_count"),
        _overflow_safe_sum("total_quantity").alias("total_quantity"),
        total("revenue").alias("revenue"),
        *[expr.alias(name) for name, expr in extra_aggs.items()],
    )
    return totals.withColumn("mean_basket", safe_ratio("revenue", "sales_count"))


def quantity_overflows() -> Column:
    """Return a predicate for totals nulled by 64-bit overflow, used to mark a run as failed."""
    return F.isnull("total_quantity")


def _overflow_safe_sum(quantity: str) -> Column:
    """Sum a column, returning null on 64-bit overflow so that one outlier cannot abort the job.

    A null input, such as an overflowed subtotal, also makes the result null.
    """
    decimal_sum = F.sum(F.col(quantity).cast("decimal(20,0)"))
    return F.when(F.bool_and(F.isnotnull(quantity)), decimal_sum.try_cast(BIGINT))
