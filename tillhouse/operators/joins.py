"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tillhouse.functions.common import task_group_id
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import staged

ALWAYS_BROADCAST_BYTES = 64 * 1024
MAX_HOT_KEYS = 1000
MAX_RANGES = 32

_SALTS_PER_TASK = 64


def join_lookups(
    df: DataFrame,
    lookups: Mapping[str, DataFrame],
    how: str = "left",
    *,
    row_id: str | None = None,
    optional: bool = False,
) -> DataFrame:
    """Join ``df`` to each table in ``lookups``, a mapping of join key to lookup table.

    Each lookup must have one row per key. Lookups within the session's broadcast threshold are
    broadcast. Larger ones use a shuffle join, with hot keys in ``df`` (e.g. a guest account or
    null) salted in proportion to row count. ``how`` is ``left``, ``inner``, ``semi`` or ``anti``.

    The salt is derived from ``row_id``, a high-cardinality column, which preserves predicate
    pushdown and column pruning through the join. Without it, all columns must be read.

    With ``optional``, each lookup is also deduplicated in the query plan, so Spark can eliminate
    a left join whose columns are unused.
    """
    hot_keys = find_hot_keys(
        df, [key for key, table in lookups.items() if not fits_broadcast(table)]
    )
    if any(hot_keys.values()):
        # The partition ID spreads duplicate rows. Salts are deterministic across task retries.
        hash_cols = [row_id] if row_id else [F.spark_partition_id(), *df.columns]
        df = df.withColumn("_spread", F.hash(*hash_cols))
    for key, table in lookups.items():
        join_keys = [key]
        if hot_keys.get(key):
            num_salts = _salt_count(df.schema[key], hot_keys[key])
            df = df.withColumn("_salt", F.pmod("_spread", num_salts))
            table = table.withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
            )
            join_keys.append("_salt")
        if optional:
            table = table.dropDuplicates(join_keys)
        df = df.join(
            table if key in hot_keys else F.broadcast(table), join_keys, how
        ).drop("_salt")
    return df.drop("_spread")


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether Spark's file-based size estimate is small enough to broadcast the table."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    size_bytes = int(
        str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return size_bytes <= max(threshold, ALWAYS_BROADCAST_BYTES)


def materialize_for_size_stats(table: DataFrame) -> DataFrame:
    """Materialize a table expected to be small, if needed, to get accurate size statistics.

    Spark estimates a filtered or joined table to be at least as large as its inputs.
    """
    return table if fits_broadcast(table) else staged(table)


def find_hot_keys(df: DataFrame, key_cols: Sequence[str]) -> dict[str, dict[int, int]]:
    """Find the values in each column that exceed half an average shuffle partition.

    Returns ``{column: {value hash: salt count}}``, with salt counts proportional to row counts.
    All columns are profiled in a single pass using fixed-size frequent-items sketches.
    """
    if not key_cols:
        return {}
    sketches = [
        F.expr(f"approx_top_k(xxhash64({key}), {MAX_HOT_KEYS})") for key in key_cols
    ]
    total_count = F.expr("array(struct(0L AS item, count(*) AS count))")
    frequent_items = (
        df.groupBy(task_group_id())
        .agg(F.array(*sketches, total_count).alias("sketches"))
        .select(F.posexplode("sketches"))
        .select("pos", F.inline("col"))
        .groupBy("pos", "item")
        .agg(F.sum("count").alias("size"))
        .orderBy(F.desc("size"))
        .take(1 + MAX_HOT_KEYS * len(key_cols))
    )
    rows_per_task = max(
        (row.size for row in frequent_items), default=0
    ) / get_shuffle_partitions(df.sparkSession)
    rows_per_salt = max(1, rows_per_task / _SALTS_PER_TASK)
    hot_keys = {key: {} for key in key_cols}
    for col_index, key_hash, row_count in frequent_items:
        if col_index < len(key_cols) and row_count > max(1, rows_per_task / 2):
            hot_keys[key_cols[col_index]][key_hash] = ceil(row_count / rows_per_salt)
    return hot_keys


def _salt_count(key_field: StructField, salt_counts: Mapping[int, int]) -> Column:
    # Hashes depend on the data type, so cast both sides of the join to the same type first.
    hash_expr = (
        f"xxhash64(try_cast({key_field.name} AS {key_field.dataType.simpleString()}))"
    )
    hot_hashes = ", ".join(f"{key_hash}L" for key_hash in salt_counts)
    count_map = f"map_from_arrays(array({hot_hashes}), array({', '.join(map(str, salt_counts.values()))}))"
    return F.expr(f"if({hash_expr} IN ({hot_hashes}), {count_map}[{hash_expr}], 1)")


def filter_to_key_range(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to rows whose key is between the minimum and maximum key in ``other_df``.

    Rows outside this range cannot match. Unlike a join, the filter enables file skipping on ``df``.
    """
    return df.filter(F.col(key).between(*other_df.agg(F.min(key), F.max(key)).first()))


def in_ranges(key: str, ranges: Iterable[tuple]) -> Column:
    """Build a pushdown predicate covering the inclusive ranges. It may also match other keys."""
    ranges = sorted(bounds for bounds in ranges if None not in bounds)
    step = max(1, ceil(len(ranges) / MAX_RANGES))
    predicates = (
        F.col(key).between(ranges[i][0], max(high for _, high in ranges[i : i + step]))
        for i in range(0, len(ranges), step)
    )
    return reduce(or_, predicates, F.lit(False))


def anti_join(df: DataFrame, other_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``other_df``, using null-safe equality."""
    other_keys_df = other_df.select(
        *[F.col(name).alias(f"_{name}") for name in key_cols]
    )
    return df.join(
        other_keys_df,
        [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in key_cols],
        "anti",
    )


def as_of_join(
    df: DataFrame, changes_df: DataFrame, key: str, date_col: str, value_col: str
) -> DataFrame:
    """Add ``value_col`` from the key's latest change on or before each row's date, or null if none.

    Both sides are unioned into one timeline per key to avoid joining each row to every change. With
    one row per key and day on each side, the date range bounds the size of each window partition.
    """
    timeline_df = changes_df.select(
        key, date_col, value_col, F.lit(False).alias("_asks")
    ).unionByName(df.withColumn("_asks", F.lit(True)), allowMissingColumns=True)
    window = (
        Window.partitionBy(key)
        .orderBy(date_col, "_asks")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest_value = F.last(value_col, ignorenulls=True).over(window)
    return timeline_df.withColumn(value_col, latest_value).filter("_asks").drop("_asks")
