"""Distributed surrogate key generation without a global counter."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.common import array_literal
from tillhouse.session import get_shuffle_partitions

_BUCKETS_PER_TASK = 16
# ``monotonically_increasing_id`` stores the per-partition row number in its lower 33 bits.
_IDS_PER_TASK = 1 << 33


def assign_surrogate_keys(
    df: DataFrame,
    surrogate: str,
    natural_key: Sequence[str],
    above: Column | int = 0,
    *,
    group: Column | None = None,
    group_sizes: Mapping[int, int] | None = None,
) -> DataFrame:
    """Assign a unique surrogate key greater than ``above`` to each row that lacks one.

    Rows are hashed into n buckets by their natural key, which must be unique. Bucket i generates
    offsets i + 1, i + 1 + n, i + 1 + 2n and so on, so uneven bucket sizes leave gaps. Assignment
    takes a single pass and is deterministic across task retries.

    ``group`` is a small integer column, and ``group_sizes`` gives approximate row counts per group.
    Each group gets a range of buckets proportional to its size. Each task then holds few groups, so
    a write partitioned by group can reuse the same shuffle.
    """
    num_buckets = _BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    bucket = F.pmod(F.xxhash64(*natural_key), F.lit(num_buckets))
    if len(group_sizes or ()) > 1:
        sizes = [
            group_sizes.get(group_id, 0) for group_id in range(max(group_sizes) + 1)
        ]
        offsets = array_literal(accumulate(sizes, initial=0), "bigint")
        start = F.get(offsets, group)
        end = F.get(offsets, group + 1)
        bucket = F.floor(
            (start + F.pmod(F.xxhash64(*natural_key), end - start))
            * num_buckets
            / sum(sizes)
        )
    existing_key = F.col(surrogate) if surrogate in df.columns else F.lit(None)
    window = Window.partitionBy("_lane").orderBy(*natural_key)
    row_index = F.count_if(existing_key.isNull()).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    key = F.coalesce(existing_key, row_index * num_buckets + F.col("_lane") + 1 + above)
    return df.withColumn("_lane", bucket).withColumn(surrogate, key).drop("_lane")


def assign_surrogate_keys_without_shuffle(
    df: DataFrame, surrogate: str, natural_key: Sequence[str], above: int = 0
) -> DataFrame:
    """Assign a new key to every row of a cached DataFrame, using its partitions as the buckets."""
    num_partitions = df.rdd.getNumPartitions()
    partition_id = F.spark_partition_id()
    row_index = F.monotonically_increasing_id() % _IDS_PER_TASK
    return df.sortWithinPartitions(*natural_key).withColumn(
        surrogate, row_index * num_partitions + partition_id + 1 + above
    )
