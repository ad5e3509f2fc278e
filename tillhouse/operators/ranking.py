"""Exact global ranking without a single-partition sort."""

from collections.abc import Mapping
from itertools import accumulate
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.common import array_literal
from tillhouse.session import get_shuffle_partitions

_RANGES_PER_TASK = 4
_SAMPLES_PER_RANGE = 100


def count_below(df: DataFrame, key: str, measures: Mapping[str, Column]) -> DataFrame:
    """Add a column named after each measure, counting the rows with a strictly lower value.

    Measures must be numeric and non-null, and ``key`` must be unique. Values are split at quantiles
    into ranges, which are ranked in parallel and offset by the row count of the lower ranges. A
    frequent value becomes a range boundary; its rows all tie, so they are salted by key. The
    boundaries only affect load balancing, never the result.

    ``df`` is scanned several times, so materialize it first. Each measure requires one shuffle, and
    the result is sorted by the last measure.
    """
    row_count = max(df.count(), 1)
    # Every task holds all the range boundaries, so use fewer tasks for small tables.
    num_tasks = min(get_shuffle_partitions(df.sparkSession), ceil(sqrt(row_count) / 16))
    num_ranges = _RANGES_PER_TASK * num_tasks
    bucket_cols = [f"_slot_{name}" for name in measures]
    values = list(measures.values())
    for bucket_col, value, bounds in zip(
        bucket_cols, values, _estimate_range_bounds(df, values, num_ranges, row_count)
    ):
        df = _with_range_bucket(df, bucket_col, value, bounds)
    counts_df = (
        df.select(F.posexplode(F.array(*bucket_cols))).groupBy("pos", "col").count()
    )
    sizes = {
        (bucket_cols[col_index], bucket_id): size
        for col_index, bucket_id, size in counts_df.collect()
    }

    for bucket_col, (name, value) in zip(bucket_cols, measures.items()):
        bucket_sizes = (
            sizes.get((bucket_col, bucket_id), 0) for bucket_id in range(2 * num_ranges)
        )
        offsets = array_literal(accumulate(bucket_sizes, initial=0), "bigint")
        start = F.get(offsets, bucket_col)
        end = F.get(offsets, F.col(bucket_col) + 1)
        salt = F.when(
            F.col(bucket_col) % 2 == 1, F.pmod(F.xxhash64(key), end - start)
        ).otherwise(0)
        rank = F.rank().over(Window.partitionBy("_task", bucket_col).orderBy(value))
        df = (
            df.withColumn("_task", ((start + salt) / row_count * num_tasks).cast("int"))
            .repartitionById(num_tasks, "_task")
            .withColumn(name, start + rank - 1)
        )
    return df.drop(*bucket_cols, "_task")


def _estimate_range_bounds(
    df: DataFrame, values: list[Column], num_ranges: int, row_count: int
) -> list[list]:
    """Estimate each column's quantiles from a fixed-size sample, as range partitioning does."""
    sample_df = df.sample(min(1.0, _SAMPLES_PER_RANGE * num_ranges / row_count), seed=0)
    fractions = array_literal((i / num_ranges for i in range(1, num_ranges)), "double")
    quantiles_df = sample_df.agg(
        *[F.percentile_approx(value, fractions, 10 * num_ranges) for value in values]
    )
    return [sorted(set(bounds or [0])) for bounds in quantiles_df.first()]


def _with_range_bucket(
    df: DataFrame, bucket_col: str, value: Column, bounds: list
) -> DataFrame:
    """Assign buckets by binary search: 2i between bounds i - 1 and i, or 2i + 1 at bound i."""
    ((_, dtype),) = df.select(value).dtypes
    sorted_bounds = array_literal(bounds, dtype)
    index = F.col(bucket_col)
    df = df.withColumn(bucket_col, F.lit(0))
    for bit in reversed(range(len(bounds).bit_length())):
        candidate = index + (1 << bit)
        next_index = F.when(
            F.get(sorted_bounds, candidate - 1) < value, candidate
        ).otherwise(index)
        df = df.withColumn(bucket_col, next_index)
    is_boundary = F.get(sorted_bounds, index).eqNullSafe(value)
    return df.withColumn(bucket_col, index * 2 + is_boundary.cast("int"))
